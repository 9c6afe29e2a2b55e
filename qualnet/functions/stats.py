"""Distribution statistics over groups of sites.

Quantiles are exact and interpolate linearly between order statistics
(position 1 + p(n - 1)), as ``percentile`` does; standard deviations are
sample ones (NULL for a single value). All aggregates skip NULL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from qualnet.functions.nulls import col_of

MAD_SCALE = 1.4826

# Names and aggregates of the six cross-site summary statistics.
SUMMARY_NAMES = ("max_val", "min_val", "q1", "q3", "mean_val", "median_val")


def _summary_exprs(value: str | Column) -> dict[str, Column]:
    x = col_of(value).cast("double")
    return {
        "max_val": F.max(x),
        "min_val": F.min(x),
        "q1": F.percentile(x, 0.25),
        "q3": F.percentile(x, 0.75),
        "mean_val": F.avg(x),
        "median_val": F.median(x),
    }


def summary_aggs(value: str | Column, names: Sequence[str] = SUMMARY_NAMES,
                 suffix: str = "") -> list[Column]:
    """max, min, first and third quartile, mean and median of ``value``."""
    exprs = _summary_exprs(value)
    return [exprs[n].alias(n + suffix) for n in names]


def attach_summary(df: DataFrame, keys: Sequence[str], value: str,
                   names: Sequence[str] = SUMMARY_NAMES, suffix: str = "") -> DataFrame:
    """Add the group's summary statistics of ``value`` to every row.

    A window over the group keys computes them in one shuffle and matches
    NULL keys like any other value, so no join back is needed.
    """
    w = Window.partitionBy(*keys)
    exprs = _summary_exprs(value)
    return df.select("*", *[exprs[n].over(w).alias(n + suffix) for n in names])


def attach_dist_stats(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Add mean, median, sd, mad, cov, max, min, range and count per group.

    mad is the scaled median absolute deviation from the group median.
    """
    w = Window.partitionBy(*keys)
    x = F.col(value).cast("double")
    out = df.select(
        "*",
        F.avg(x).over(w).alias("mean_val"),
        F.median(x).over(w).alias("median_val"),
        F.stddev_samp(x).over(w).alias("sd_val"),
        F.max(x).over(w).alias("max_val"),
        F.min(x).over(w).alias("min_val"),
        F.count(F.lit(1)).over(w).alias("total_ct"),
    )
    return out.select(
        "*",
        (F.lit(MAD_SCALE) * F.median(F.abs(x - F.col("median_val"))).over(w)).alias("mad_val"),
        F.try_divide(F.col("sd_val"), F.col("mean_val")).alias("cov_val"),
        (F.col("max_val") - F.col("min_val")).alias("range_val"),
    )


def eligibility(mean: str = "mean_val", median: str = "median_val", rng: str = "range_val",
                cov: str = "cov_val", n: str = "total_ct") -> Column:
    """'no' for groups too flat or too small for outlier detection, else 'yes'.

    A group is ineligible when mean < 0.02, median < 0.01, (mean < 0.05 and
    range < 0.1) or (cov < 0.05 and n < 11); a NULL comparison counts false.
    """
    def t(c: Column) -> Column:
        return F.coalesce(c, F.lit(False))

    m, md, r, cv, k = (F.col(c) for c in (mean, median, rng, cov, n))
    bad = (t(m < 0.02) | t(md < 0.01) | t((m < 0.05) & (r < 0.1)) | t((cv < 0.05) & (k < 11)))
    return F.when(bad, F.lit("no")).otherwise(F.lit("yes"))
