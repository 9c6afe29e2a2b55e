"""Expected concepts present (ecp)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qualnet.functions.nulls import with_app


def ecp_category(ecp_output: DataFrame, categories: DataFrame, default: str = "other") -> DataFrame:
    """Add the check's category (``default`` when unlisted) and a person label."""
    cats = categories.select("check_name", F.col("check_cat").alias("_cat")).distinct()
    out = ecp_output.join(cats, "check_name", "left")
    out = out.withColumn("check_cat", F.coalesce(F.col("_cat"), F.lit(default))).drop("_cat")
    out = with_app(out, "_person")
    return out.select("site", "check_type", "database_version", "check_name", "concept_group",
                      "cohort_denominator", "prop_with_concept", "check_cat", "check_name_app")
