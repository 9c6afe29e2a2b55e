"""Cross-site anomaly detection: group statistics, outlier flags, plot clipping.

Group statistics complete the data first: every site gets a row in every
group (zero-filled), since a site without a row is evidence of a value of
zero, not of no value. Outlier cut-offs follow a t-based rule:

    centre +/- t(p, n - 1) x scale

with centre the group mean (or median), scale the scaled median absolute
deviation (or the sample sd), n the number of eligible rows of the group and
t the Student-t quantile of the tail probability ``p``. With ``tail='both'``
both cut-offs use the one-sided ``p`` quantile; 'upper' or 'lower' keep one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from qualnet.functions.stats import MAD_SCALE, attach_dist_stats, eligibility
from qualnet.functions.tdist import t_quantile_col

NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType,
           T.DecimalType)

STAT_COLUMNS = ["mean_val", "median_val", "sd_val", "mad_val", "cov_val", "max_val", "min_val",
                "range_val", "total_ct", "analysis_eligible"]


def complete_sites(df: DataFrame, grp_vars: Sequence[str]) -> DataFrame:
    """Every distinct site crossed with every distinct group, data left-joined.

    Unmatched rows carry NULL text and 0 in every numeric column (matched
    rows' NULL numbers become 0 too). The product is the output itself --
    one row per site and group -- and both sides are distinct lists of the
    small check results, not of raw facts.
    """
    keys = ["site", *grp_vars]
    sites = df.select("site").distinct()
    groups = df.select(*grp_vars).distinct()
    grid = sites.crossJoin(groups).select(*[F.col(c).alias(f"_g_{c}") for c in keys])
    cond = [F.col(f"_g_{c}").eqNullSafe(F.col(c)) for c in keys]
    rest = [c for c in df.columns if c not in keys]
    out = grid.join(df, cond, "left").select(*[F.col(f"_g_{c}").alias(c) for c in keys],
                                             *[F.col(c) for c in rest])
    numeric = [f.name for f in out.schema.fields if isinstance(f.dataType, NUMERIC)]
    return out.fillna(0, subset=numeric) if numeric else out


def group_stats(df: DataFrame, grp_vars: Sequence[str], var_col: str) -> DataFrame:
    """Completed rows with their group's distribution statistics and eligibility."""
    completed = complete_sites(df, grp_vars)
    out = attach_dist_stats(completed, grp_vars, var_col)
    return out.withColumn("analysis_eligible", eligibility())


def detect_outliers(df: DataFrame, column_analysis: str, column_variable: str | Sequence[str],
                    column_eligible: str = "analysis_eligible", p: float = 0.9,
                    tail: str = "both", center: str = "mean", scale: str = "mad") -> DataFrame:
    """Add ``lower_tail``, ``upper_tail`` and ``anomaly_yn`` to every row.

    Cut-offs are computed per value of ``column_variable`` over eligible
    rows only; those rows are 'outlier' or 'not outlier', the others 'no
    outlier in group'.
    """
    by = [column_variable] if isinstance(column_variable, str) else list(column_variable)
    eligible = F.col(column_eligible) == "yes"
    x = F.when(eligible, F.col(column_analysis).cast("double"))
    w = Window.partitionBy(*by)
    centre = F.avg(x).over(w) if center == "mean" else F.median(x).over(w)
    stats = [F.count(x).over(w).alias("_n"), centre.alias("_centre")]
    if scale == "mad":
        stats.append(F.median(x).over(w).alias("_med"))
    out = df.select("*", *stats)
    if scale == "mad":
        spread = F.lit(MAD_SCALE) * F.median(F.abs(x - F.col("_med"))).over(w)
    else:
        spread = F.stddev_samp(x).over(w)
    out = out.select("*", spread.alias("_scale"))
    tq = t_quantile_col(p, F.col("_n") - 1)
    has = F.col("_n") > 0
    upper = F.when(eligible & has & F.lit(tail in ("both", "upper")),
                   F.col("_centre") + tq * F.col("_scale")).cast("double")
    lower = F.when(eligible & has & F.lit(tail in ("both", "lower")),
                   F.col("_centre") - tq * F.col("_scale")).cast("double")
    out = out.select(*[c for c in out.columns if c not in ("upper_tail", "lower_tail")],
                     upper.alias("upper_tail"), lower.alias("lower_tail"))
    v = F.col(column_analysis)
    flag = (F.when(~F.coalesce(eligible, F.lit(False)), F.lit("no outlier in group"))
            .when(F.coalesce(v < F.col("lower_tail"), F.lit(False))
                  | F.coalesce(v > F.col("upper_tail"), F.lit(False)), F.lit("outlier"))
            .otherwise(F.lit("not outlier")))
    keep = [c for c in out.columns if c not in ("_n", "_centre", "_med", "_scale", "anomaly_yn")]
    return out.select(*keep, flag.alias("anomaly_yn"))


def clip_outliers_for_plot(flagged: DataFrame, totals: DataFrame,
                           value: str = "prop_total_change",
                           group: str = "application",
                           bounds_keys: Sequence[str] = ("check_name", "application")) -> DataFrame:
    """``plot_prop``: outliers and out-of-bounds totals clipped to the non-outlier range.

    ``flagged`` are site rows with cut-offs and flags; ``totals`` are the
    network rows, which take their check's cut-offs. If no cut-off exists
    anywhere every row keeps its value; otherwise totals without cut-offs
    are dropped. The clip range is the min and max value of non-outliers
    per ``group``.
    """
    keys = list(bounds_keys)
    bounds = (flagged.filter(F.col("lower_tail").isNotNull() & F.col("upper_tail").isNotNull())
              .select(*keys, "lower_tail", "upper_tail").distinct())
    any_bounds = bounds.agg((F.count(F.lit(1)) > 0).alias("_any"))
    t = totals.drop("lower_tail", "upper_tail", "anomaly_yn")
    # any_bounds is one row (a global aggregate), so broadcasting it is safe.
    with_b = t.join(bounds, keys, "left").crossJoin(F.broadcast(any_bounds))
    with_b = with_b.filter(~F.col("_any") | F.col("lower_tail").isNotNull()).drop("_any")
    rows = flagged.unionByName(with_b, allowMissingColumns=True)
    ranges = (flagged.filter(F.coalesce(F.col("anomaly_yn") != "outlier", F.lit(True)))
              .groupBy(group).agg(F.min(value).alias("_lo"), F.max(value).alias("_hi")))
    rows = rows.join(ranges, group, "left")
    clip = F.coalesce(F.col("anomaly_yn") == "outlier", F.lit(False)) | (F.col("site") == "total")
    plot = (F.when(clip & (F.col(value) < F.col("lower_tail")), F.col("_lo"))
            .when(clip & (F.col(value) > F.col("upper_tail")), F.col("_hi"))
            .otherwise(F.col(value)))
    return rows.withColumn("plot_prop", plot).drop("_lo", "_hi")


def anomaly_thresholds(flagged: DataFrame, check_type_col: str, keep_operator: str,
                       app_suffix: str | None, application: str) -> DataFrame:
    """Turn per-site cut-offs into one-sided thresholds.

    Distinct (check_type, check_name, site, bounds) are unpivoted into
    'lt' (lower) and 'gt' (upper) rows; NULL bounds are dropped and only
    ``keep_operator`` rows kept. ``app_suffix`` builds ``check_name_app``
    unless the frame already carries it.
    """
    cols = [check_type_col, "check_name", "site", "lower_tail", "upper_tail"]
    has_app = "check_name_app" in flagged.columns and app_suffix is None
    if has_app:
        cols.append("check_name_app")
    b = flagged.select(*cols).distinct()
    long = b.select(*[c for c in cols if c not in ("lower_tail", "upper_tail")], F.inline(F.array(
        F.struct(F.lit("lt").alias("threshold_operator"), F.col("lower_tail").alias("threshold")),
        F.struct(F.lit("gt").alias("threshold_operator"), F.col("upper_tail").alias("threshold")))))
    long = long.filter(F.col("threshold").isNotNull() & (F.col("threshold_operator") == keep_operator))
    if not has_app:
        long = long.withColumn("check_name_app", F.concat(F.col("check_name"), F.lit(app_suffix)))
    return long.withColumnRenamed(check_type_col, "check_type") \
        .withColumn("application", F.lit(application))
