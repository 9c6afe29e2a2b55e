"""Tables behind the issue reports (the queries; rendering is left to the reader)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from qualnet.functions.nulls import round_half
from qualnet.operators.cohort import suppress


def violations_with_metadata(violations: DataFrame, threshold_limits: DataFrame) -> DataFrame:
    """Violations with their check type, value rounded to two places."""
    meta = threshold_limits.select("check_name", "check_type").distinct()
    out = violations.drop("check_type") if "check_type" in violations.columns else violations
    out = out.join(meta, "check_name", "left")
    return out.select("site", "check_type", "check_name", "check_name_app", "threshold",
                      "threshold_operator", round_half("value_output", 2).alias("value_output"))


def issues_by_check_type(vwm: DataFrame, threshold_limits: DataFrame, total_label: str = "total") -> DataFrame:
    """Sites with issues (the total pseudo-site not counted) and issues per check type."""
    types = threshold_limits.select("check_type").distinct()
    v = vwm.select("check_type", "site", F.lit(1).alias("_m"))
    j = types.join(v, "check_type", "left")
    n_sites = F.count_distinct("site") + F.max(F.col("site").isNull().cast("int"))
    return j.groupBy("check_type").agg(
        F.greatest(n_sites - F.lit(1), F.lit(0)).cast("bigint").alias("sites"),
        F.count("_m").alias("issues"))


def sites_per_check(vwm: DataFrame, total_label: str = "total") -> DataFrame:
    """Distinct violating sites per check application, labelled with the type's total.

    One rollup over (check type, application) counts distinct sites at both
    levels in a single pass; the type's count is spread to its applications
    with a window over the type (one row per application of the type).
    Applications without a check type are left out.
    """
    v = vwm.filter(F.col("site") != total_label)
    levels = v.rollup("check_type", "check_name_app").agg(F.count_distinct("site").alias("n_sites"),
                                                          F.grouping_id().alias("_g"))
    levels = levels.filter((F.col("_g") <= 1) & F.col("check_type").isNotNull())
    type_sites = F.max(F.when(F.col("_g") == 1, F.col("n_sites"))).over(Window.partitionBy("check_type"))
    out = levels.select("*", type_sites.alias("_type_sites")).filter(F.col("_g") == 0)
    return out.select("check_type", "check_name_app", "n_sites",
                      F.concat(F.col("check_type"), F.lit(" ("), F.col("_type_sites").cast("string"),
                               F.lit(" sites)")).alias("label"))


def issues_per_site(violations: DataFrame, previous: DataFrame) -> DataFrame:
    """Issues per site this cycle with the previous cycle's count beside it."""
    cur = violations.groupBy("site").agg(F.count(F.lit(1)).alias("issues"))
    prev = previous.groupBy("site").agg(F.count(F.lit(1)).alias("prev_issues"))
    return cur.join(prev, "site", "left")


def new_or_recurring(violations: DataFrame, previous: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Compare each violation with the value that violated in the previous cycle.

    ``status`` is 'new' or 'recurring'. ``trend`` is 'improved', 'worse' or
    'unchanged' by the distance towards compliance, and NULL for new issues.
    Several previous rows of one site, application and operator count as the
    one with the lowest threshold; repeated rows change nothing.
    """
    keys = ["site", "check_name_app", "threshold_operator"]
    before = previous.filter("value_output IS NOT NULL").groupBy(*keys).agg(
        F.min(F.struct("threshold", "value_output"))["value_output"].alias("value_prev"))
    # A 'gt' threshold is complied with by going down, an 'lt' one by going up.
    gain = (F.col("value_output") - F.col("value_prev")) * F.when(F.col("threshold_operator") == "gt", -1).otherwise(1)
    trend = F.when(gain >= tolerance, "improved").when(gain <= -tolerance, "worse").when(gain.isNotNull(), "unchanged")
    return violations.join(before, keys, "left").withColumns({
        "status": F.when(F.col("value_prev").isNull(), "new").otherwise("recurring"), "trend": trend})


def checks_without_threshold(applied: Sequence[DataFrame], total_label: str = "total") -> DataFrame:
    """Check applications that had values but no threshold, totals excluded."""
    parts = [a.filter(F.col("threshold").isNull() & (F.col("site") != total_label))
             .select("check_name", "check_name_app") for a in applied]
    out = parts[0]
    for p in parts[1:]:
        out = out.union(p)
    return out.distinct()


def split_expected(violations: DataFrame, pattern: str, apps: Sequence[str]) -> DataFrame:
    """Tag each violation as expected (pattern or listed application) or not."""
    expected = F.col("check_name_app").rlike(pattern) | F.col("check_name_app").isin(*apps)
    return violations.withColumn("expected", F.coalesce(expected, F.lit(False)))


def attrition(steps: DataFrame) -> DataFrame:
    """Attrition table: counts 1..10 suppressed, percent of the prior step.

    ``steps`` has (step, label, n); the percent uses unsuppressed counts.
    The frame holds one row per step, so ordering it in one task is free.
    """
    w = Window.orderBy("step")
    pct = round_half(F.try_divide(F.lit(100.0) * F.col("n"), F.lag("n").over(w)), 1)
    return steps.select("step", "label", suppress("n").cast("bigint").alias("n"), pct.alias("pct_prior"))


def persons_by_sex_and_race(persons: DataFrame) -> DataFrame:
    """Persons per race code and sex (F, M, other), small counts suppressed."""
    sex = F.upper(F.trim(F.col("gender_source_value")))
    sex = F.when(sex.isin("F", "M"), sex).otherwise(F.lit("other"))
    race = F.coalesce(F.col("race_source_value"), F.lit("missing"))
    p = persons.select(race.alias("race"), sex.alias("sex"))
    out = p.groupBy("race").agg(*[F.count(F.when(F.col("sex") == s, 1)).alias(s.lower())
                                  for s in ("F", "M", "other")])
    return out.select("race", *[suppress(c).cast("bigint").alias(c) for c in ("f", "m", "other")])
