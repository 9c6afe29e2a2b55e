"""NULL, division and rounding rules.

Check results are summed in two ways. Where the original step ran in a
database, ``sum`` skips NULL (Spark's own ``sum``). Where it ran on an
in-memory frame, a single missing value makes the sum missing: that is
:func:`na_sum`. Divisions never raise: a zero or missing denominator gives
NULL (:func:`ratio`) or 0 where the step fills zeros (:func:`ratio_or_zero`).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def na_sum(c: str | Column) -> Column:
    """Sum that is NULL when any value of the group is NULL."""
    c = col_of(c)
    return F.when(F.count(F.lit(1)) == F.count(c), F.sum(c))


def ratio(num: str | Column, den: str | Column) -> Column:
    """num / den as double; NULL when den is 0 or either side is NULL."""
    return F.try_divide(col_of(num).cast("double"), col_of(den).cast("double"))


def ratio_or_zero(num: str | Column, den: str | Column) -> Column:
    """num / den as double; 0 when the ratio is undefined."""
    return F.coalesce(ratio(num, den), F.lit(0.0))


def round_half(c: str | Column, digits: int) -> Column:
    """Round half away from zero on the decimal value of a double.

    Spark rounds a double through its shortest decimal form, so 0.285 gives
    0.29 (the binary value is 0.28499...). NULL stays NULL.
    """
    return F.round(col_of(c).cast("double"), digits)


def with_app(df: DataFrame, suffix: str, source: str = "check_name",
             name: str = "check_name_app") -> DataFrame:
    """Add the application-qualified check name ``check_name || suffix``."""
    return df.withColumn(name, F.concat(F.col(source), F.lit(suffix)))


def bind_rows(*frames: DataFrame) -> DataFrame:
    """Union by column name; columns missing on one side become NULL."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
