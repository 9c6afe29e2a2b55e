"""String helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from qualnet.functions.nulls import col_of


def remove_first(c: str | Column, *alternatives: str) -> Column:
    """Remove only the earliest occurrence of any of the literal alternatives."""
    import re

    alt = "|".join(re.escape(a) for a in alternatives)
    return F.regexp_replace(col_of(c), F.lit(f"^(.*?)(?:{alt})"), F.lit("$1"))


def first_word(c: str | Column) -> Column:
    """Text before the first space (the whole text when there is none)."""
    return F.substring_index(col_of(c), " ", 1)
