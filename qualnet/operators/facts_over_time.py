"""Facts over time (fot): monthly counts, seasonal heuristic, ratios.

The seasonal heuristic compares a month's count with 0.25 x the previous
row + 0.25 x the next row + 0.5 x the row twelve rows earlier of the same
series. Neighbours are rows, not calendar months: a gap in the series
shifts them. One window per series (site and check) replaces a loop over
series; each window partition holds one series' months.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from qualnet.functions.nulls import round_half
from qualnet.operators.facts import distinct_facts, grouping_tasks

HEUR_COLUMNS = ["domain", "site", "check_name", "check_desc", "month_end", "check"]


def seasonal_heuristic(df: DataFrame, series: Sequence[str], time_col: str = "month_end",
                       target_col: str = "row_cts") -> DataFrame:
    """Add ``check`` = x / (.25 lag1 + .25 lead1 + .5 lag12) - 1; drop undefined rows."""
    w = Window.partitionBy(*series).orderBy(time_col)
    x = F.col(target_col).cast("double")
    denom = (F.lit(0.25) * F.lag(x, 1).over(w) + F.lit(0.25) * F.lead(x, 1).over(w)
             + F.lit(0.5) * F.lag(x, 12).over(w))
    out = df.withColumn("_denom", denom)
    out = out.filter(F.col("_denom").isNotNull() & (F.col("_denom") != 0))
    return out.withColumn("check", x / F.col("_denom") - F.lit(1.0)).drop("_denom")


def site_heuristic(fot_output: DataFrame, target_col: str = "row_cts") -> DataFrame:
    """Heuristic per site and check over months."""
    out = seasonal_heuristic(fot_output, ["site", "check_name"], target_col=target_col)
    return out.select(*HEUR_COLUMNS)


def network_heuristic(fot_output: DataFrame, target_col: str = "row_cts",
                      label: str = "all") -> DataFrame:
    """Heuristic of the counts summed over sites (site ``label``)."""
    keys = ["domain", "month_end", "check_name", "check_desc"]
    summed = fot_output.groupBy(*keys).agg(F.sum(target_col).alias(target_col))
    out = seasonal_heuristic(summed, ["check_name", "check_desc", "domain"], target_col=target_col)
    return out.select(F.col("domain"), F.lit(label).alias("site"), "check_name", "check_desc",
                      "month_end", "check")


def heuristic_table(fot_output: DataFrame, target_col: str = "row_cts") -> DataFrame:
    """Distinct union of the site and network heuristic rows."""
    return site_heuristic(fot_output, target_col).union(network_heuristic(fot_output, target_col)) \
        .distinct()


def heuristic_summary(heuristics: DataFrame) -> DataFrame:
    """Sample sd, quartiles, median and mean of the heuristic per domain, check and site."""
    x = F.col("check")
    return heuristics.groupBy("domain", "check_name", "site").agg(
        F.stddev_samp(x).alias("std_dev"), F.percentile(x, 0.25).alias("pct_25"),
        F.percentile(x, 0.75).alias("pct_75"), F.median(x).alias("med"), F.avg(x).alias("m"))


def distance_from_network(heuristics: DataFrame, label: str = "all") -> DataFrame:
    """Each row's heuristic minus the network's for the same check and month.

    The network rows are one per check and month, so the join adds at
    most one match per row.
    """
    keys = ["domain", "check_name", "month_end", "check_desc"]
    centroid = heuristics.filter(F.col("site") == label).select(*keys, F.col("check").alias("centroid"))
    out = heuristics.join(centroid, keys)
    return out.select("domain", "site", "check_name", "check_desc", "month_end", "check", "centroid",
                      (round_half("check", 3) - round_half("centroid", 3)).alias("distance"))


def monthly_ratios(fot_output: DataFrame, denom_mult: int = 10000) -> DataFrame:
    """Persons per ``denom_mult`` of the site's persons that month, plus pseudo-sites.

    ``row_ratio`` is 0 when row_pts or total_pt is 0 and NULL when total_pt
    is missing. Pseudo-sites 'allsite_median' and 'allsite_mean' hold the
    cross-site median and mean per check and month.
    """
    ratio = F.when((F.col("row_pts") == 0) | (F.col("total_pt") == 0), F.lit(0.0)).otherwise(
        F.col("row_pts").cast("double") / F.col("total_pt") * F.lit(float(denom_mult)))
    cols = ["site", "domain", "check_type", "check_name", "check_desc", "database_version",
            "month_end", "row_cts", "row_pts", "total_pt"]
    rows = fot_output.select(*cols, ratio.alias("row_ratio"))
    keys = ["check_type", "check_name", "check_desc", "database_version", "month_end"]
    stats = rows.groupBy(*keys).agg(F.median("row_ratio").alias("_med"), F.avg("row_ratio").alias("_mean"))
    pseudo = stats.select(*keys, F.inline(F.array(
        F.struct(F.lit("allsite_median").alias("site"), F.col("_med").alias("row_ratio")),
        F.struct(F.lit("allsite_mean").alias("site"), F.col("_mean").alias("row_ratio")))))
    return rows.unionByName(pseudo, allowMissingColumns=True).select(*cols, "row_ratio")


def monthly_counts_from_facts(facts: DataFrame, check_name: str = "fot_conditions",
                              date_col: str = "condition_start_date") -> DataFrame:
    """Rows, distinct persons and the site's distinct persons per site and month.

    Exact repeated rows count once. Persons are counted first per (site,
    month, person) -- a shuffle spread over persons -- then per month.
    """
    person_month = ["site", "month_end", "person_id"]
    rows = distinct_facts(facts, ["site", F.last_day(date_col).alias("month_end"), "person_id"])
    per_person = rows.repartition(grouping_tasks(facts), *person_month).groupBy(*person_month).agg(F.count(F.lit(1)).alias("n"))
    out = per_person.groupBy("site", "month_end").agg(F.sum("n").alias("row_cts"),
                                                      F.count("person_id").alias("row_pts"))
    return out.select("site", F.lit(check_name).alias("check_name"), "month_end", "row_cts",
                      "row_pts", F.col("row_pts").alias("total_pt"))
