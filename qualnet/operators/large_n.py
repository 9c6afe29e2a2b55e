"""Cross-site ("large N") summaries of post-processed tables.

With many sites a dashboard shows the distribution instead of every site:
max, min, quartiles, mean and median of a value per check, either beside
every site row (wide) or as pseudo-site rows (long). Network total rows
are passed through untouched.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qualnet.functions.nulls import bind_rows, ratio_or_zero
from qualnet.functions.stats import SUMMARY_NAMES, attach_summary, summary_aggs

TIME_NAMES = ("mean_val", "median_val")


def summarize_wide(df: DataFrame, value: str, grp_vars: Sequence[str],
                   total_label: str = "total", suffix: str = "") -> DataFrame:
    """Group statistics beside every non-total row; total rows appended with NULL statistics."""
    is_total = F.coalesce(F.col("site") == total_label, F.lit(False))
    sites = attach_summary(df.filter(~is_total), list(grp_vars), value, suffix=suffix)
    return sites.unionByName(df.filter(is_total), allowMissingColumns=True)


def summarize_long(df: DataFrame, value: str, grp_vars: Sequence[str],
                   names: Sequence[str] = SUMMARY_NAMES) -> DataFrame:
    """Group statistics appended as pseudo-site rows (site = statistic name)."""
    stats = df.groupBy(*grp_vars).agg(*summary_aggs(value, names))
    pseudo = stats.select(*grp_vars, F.inline(F.array(*[
        F.struct(F.lit(n).alias("site"), F.col(n).alias(value)) for n in names])))
    return df.unionByName(pseudo, allowMissingColumns=True)


def summarize_time(df: DataFrame, value: str, grp_vars: Sequence[str]) -> DataFrame:
    """Mean and median per group and time point as pseudo-site rows."""
    return summarize_long(df, value, grp_vars, TIME_NAMES)


def violation_share(props: DataFrame) -> DataFrame:
    """Per site and check, summed violations over the distinct denominators.

    Sites without violation rows count 0; the share is 0 when the
    denominator is 0.
    """
    keys = ["site", "table_application", "measurement_column", "check_type", "check_name"]
    denoms = props.select(*keys, "total_denom_ct").distinct()
    viol = (props.filter(~F.col("accepted_value")).groupBy(*keys, "total_denom_ct")
            .agg(F.sum("total_viol_ct").alias("tot_viol_ct")))
    cond = [denoms[c].eqNullSafe(viol[c]) for c in [*keys, "total_denom_ct"]]
    j = denoms.join(viol, cond, "left").select(*[denoms[c] for c in [*keys, "total_denom_ct"]],
                                               F.coalesce(viol["tot_viol_ct"], F.lit(0)).alias("tot_viol_ct"))
    return j.select("*", ratio_or_zero("tot_viol_ct", "total_denom_ct").alias("prop_viol"),
                    F.lit("no violation rows").alias("accepted_value"))


def person_visit_summary(cfd: DataFrame, grp_vars: Sequence[str], total_label: str = "total") -> DataFrame:
    """Person and visit documentation summaries side by side, totals appended."""
    is_total = F.coalesce(F.col("site") == total_label, F.lit(False))
    sites = cfd.filter(~is_total)
    sites = attach_summary(sites, list(grp_vars), "fact_pts_prop", suffix="_pts")
    sites = attach_summary(sites, list(grp_vars), "fact_visits_prop", suffix="_visits")
    return bind_rows(sites, cfd.filter(is_total))
