"""Data-cycle change (dc): counts of the previous and current cycle side by side."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qualnet.functions.nulls import na_sum, ratio, round_half

CELL = ["site", "domain", "check_name", "check_type"]


def cycle_change(dc_output: DataFrame, previous: str, current: str) -> DataFrame:
    """Pivot counts by version, add network totals and the relative change.

    For each (site, domain, check_name, check_type) present in any version,
    application 'rows' compares ``total_ct`` and 'person' ``total_pt_ct`` of
    the two cycles (NULL when a cycle's row or value is missing). Network
    totals (site 'total') sum each cycle over sites and are NULL when any
    site's value is missing. ``prop_total_change`` = round((cur - prev) /
    prev, 2), 0 when prev is 0 or either side is missing. Exact repeated
    rows count once.
    """
    prev_c, cur_c = f"total_ct_{previous}", f"total_ct_{current}"
    rows = dc_output.select(*CELL, "database_version", "total_ct", "total_pt_ct").distinct()
    v = F.col("database_version")

    def at(version: str, c: str):
        return F.max(F.when(v == version, F.col(c)))

    wide = rows.groupBy(*CELL).agg(
        at(previous, "total_ct").alias("r_prev"), at(current, "total_ct").alias("r_cur"),
        at(previous, "total_pt_ct").alias("p_prev"), at(current, "total_pt_ct").alias("p_cur"),
    )
    long = wide.select(*CELL, F.inline(F.array(
        F.struct(F.lit("rows").alias("application"), F.col("r_prev").alias(prev_c),
                 F.col("r_cur").alias(cur_c)),
        F.struct(F.lit("person").alias("application"), F.col("p_prev").alias(prev_c),
                 F.col("p_cur").alias(cur_c)),
    )))
    totals = (long.groupBy("domain", "check_name", "check_type", "application")
              .agg(na_sum(prev_c).alias(prev_c), na_sum(cur_c).alias(cur_c))
              .withColumn("site", F.lit("total")))
    out = long.unionByName(totals)
    change = round_half(ratio(F.col(cur_c) - F.col(prev_c), F.col(prev_c)), 2)
    return out.select(
        "site", "domain", "check_name", "check_type", "application",
        F.col(prev_c).cast("bigint").alias(prev_c), F.col(cur_c).cast("bigint").alias(cur_c),
        F.coalesce(change, F.lit(0.0)).alias("prop_total_change"),
        F.concat(F.col("check_name"), F.lit("_"), F.col("application")).alias("check_name_app"),
    )
