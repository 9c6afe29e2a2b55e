"""Clinical fact documentation (cfd) per visit type."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qualnet.functions.nulls import ratio, round_half, with_app
from qualnet.functions.text import remove_first

COUNTS = ["fact_visits", "fact_pts", "no_fact_visits", "no_fact_pts", "total_visits", "total_pts"]
PROPS = ["fact_visits_prop", "no_fact_visits_prop", "fact_pts_prop", "no_fact_pts_prop"]
CFD_COLUMNS = ["site", "check_type", "database_version", "check_desc", "check_name", "visit_type",
               *COUNTS, *PROPS]


def cfd_with_totals(cfd_output: DataFrame, version: str, check_type: str = "cfd") -> DataFrame:
    """Site rows as they arrive plus network totals with rounded proportions.

    Totals (site 'total') sum the six counts per (check_desc, check_name,
    visit_type); ``no_fact_*_prop`` = round(no_fact / total, 2) and
    ``fact_*_prop`` = 1 - that. Every row gets ``check_name_app`` and a short
    description without the first 'visits_with_' or '_visits'.
    """
    keys = ["check_desc", "check_name", "visit_type"]
    totals = cfd_output.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in COUNTS])
    nfv = round_half(ratio("no_fact_visits", "total_visits"), 2)
    nfp = round_half(ratio("no_fact_pts", "total_pts"), 2)
    totals = totals.select(
        F.lit("total").alias("site"), F.lit(check_type).alias("check_type"),
        F.lit(version).alias("database_version"), *keys, *COUNTS,
        (F.lit(1.0) - nfv).alias("fact_visits_prop"), nfv.alias("no_fact_visits_prop"),
        (F.lit(1.0) - nfp).alias("fact_pts_prop"), nfp.alias("no_fact_pts_prop"))
    out = cfd_output.select(*CFD_COLUMNS).unionByName(totals.select(*CFD_COLUMNS))
    out = with_app(out, "_visits")
    return out.withColumn("check_desc_neat", remove_first("check_desc", "visits_with_", "_visits"))


def application_unpivot(df: DataFrame, apps: dict[str, str],
                        keep: tuple[str, ...] = ("site", "check_name")) -> DataFrame:
    """One (check_name_app, value_output) row per application column.

    ``apps`` maps a suffix of ``check_name`` to the column holding that
    application's value, e.g. {'_visits': 'fact_visits_prop'}.
    """
    pairs = [F.struct(F.concat(F.col("check_name"), F.lit(sfx)).alias("check_name_app"),
                      F.col(c).cast("double").alias("value_output")) for sfx, c in apps.items()]
    return df.select(*keep, F.inline(F.array(*pairs)))
