"""Threshold jobs: defaults, reviewed and historical values, violations, reports.

Every job builds its plan through one :class:`ThresholdRun`, whose pieces are
built once and shared: the violation list's two branches, for instance, use
the same threshold frame, so Spark plans (and, under adaptive execution,
runs) that part once.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qualnet.config import DEFAULT, CycleConfig
from qualnet.operators import anomaly, cycle_change, reports, thresholds, unmapped
from qualnet.plans.output import lasting_table, new_run
from qualnet.sources.store import append_distinct, read_lasting
from qualnet.sources.tables import TableFolder

APPLIED_COLUMNS = ["site", "threshold", "threshold_operator", "check_name", "check_name_app",
                   "value_output", "violation", "rc_finalflag"]
HISTORY_COLUMNS = ["site", "check_type", "check_name", "check_name_app", "threshold_operator", "threshold",
                   "database_version", "rc_finalflag"]


class ThresholdRun:
    """Lazily built pieces of one cycle's threshold run over a table folder."""

    def __init__(self, spark: SparkSession, folder: str, cfg: CycleConfig = DEFAULT):
        self.spark, self.folder, self.cfg = spark, folder, cfg
        self.t = TableFolder(spark, folder)

    @cached_property
    def limits(self) -> DataFrame:
        return self.t["threshold_limits"]

    @cached_property
    def defaults(self) -> DataFrame:
        return thresholds.default_thresholds(self.limits, self.cfg.current_version)

    @cached_property
    def review(self) -> DataFrame:
        return thresholds.normalize_review(self.t["issue_review"], self.cfg.flag1_app)

    @cached_property
    def sites(self) -> DataFrame:
        return self.t.table("dc_output", ["site"]).union(self.t.table("uc_output", ["site"])).distinct()

    @cached_property
    def site_thresholds(self) -> DataFrame:
        return thresholds.determine_thresholds(self.defaults, self.review, self.t["thresholds_history"],
                                               self.sites)

    @cached_property
    def borrowed(self) -> DataFrame:
        return thresholds.borrow_threshold(self.site_thresholds, self.cfg.borrow_pairs) \
            .select(*thresholds.THR_COLUMNS)

    @cached_property
    def uc_rows(self) -> DataFrame:
        return unmapped.uc_with_totals(self.t["uc_output"])

    @cached_property
    def dc_rows(self) -> DataFrame:
        return cycle_change.cycle_change(self.t["dc_output"], self.cfg.previous_version,
                                         self.cfg.current_version)

    @cached_property
    def applied_uc(self) -> DataFrame:
        out = thresholds.apply_thresholds(self.uc_rows, self.borrowed, "unmapped_prop")
        return out.select(*APPLIED_COLUMNS)

    @cached_property
    def applied_dc(self) -> DataFrame:
        rows = self.dc_rows.filter(F.col("application").isin("rows", "person"))
        out = thresholds.apply_thresholds(rows, self.borrowed, "prop_total_change")
        return out.select(F.col("application").alias("check_app"), *APPLIED_COLUMNS)

    @cached_property
    def violations(self) -> DataFrame:
        uc = self.applied_uc.select(F.lit("rows").alias("check_app"), *APPLIED_COLUMNS)
        return thresholds.violation_list([uc, self.applied_dc])

    @cached_property
    def with_metadata(self) -> DataFrame:
        return reports.violations_with_metadata(self.violations, self.limits)


def default_thresholds(spark: SparkSession, folder: str, cfg: CycleConfig = DEFAULT) -> DataFrame:
    """Default thresholds of the cycle, site 'default'."""
    return ThresholdRun(spark, folder, cfg).defaults.select(
        "check_type", "check_name_app", "check_name", "threshold", "threshold_operator", "database_version", "site")


def normalize_issue_review(spark: SparkSession, folder: str, cfg: CycleConfig = DEFAULT) -> DataFrame:
    """Review decisions with operator and final-flag codes, those that matter kept."""
    return ThresholdRun(spark, folder, cfg).review


def determine_site_thresholds(spark: SparkSession, folder: str, cfg: CycleConfig = DEFAULT) -> DataFrame:
    """Threshold per site and check application for this cycle."""
    return ThresholdRun(spark, folder, cfg).site_thresholds


def borrow_threshold(spark: SparkSession, folder: str, cfg: CycleConfig = DEFAULT) -> DataFrame:
    """Site thresholds with derived applications taking their source's value."""
    return ThresholdRun(spark, folder, cfg).borrowed


def apply_thresholds_uc(spark: SparkSession, folder: str, cfg: CycleConfig = DEFAULT) -> DataFrame:
    """Unmapped-concept results against this cycle's thresholds."""
    return ThresholdRun(spark, folder, cfg).applied_uc


def apply_thresholds_dc(spark: SparkSession, folder: str, cfg: CycleConfig = DEFAULT) -> DataFrame:
    """Cycle change against this cycle's thresholds, per application."""
    return ThresholdRun(spark, folder, cfg).applied_dc


def violation_list(spark: SparkSession, folder: str, cfg: CycleConfig = DEFAULT) -> DataFrame:
    """Violations of the cycle that were not marked stop-flagging."""
    return ThresholdRun(spark, folder, cfg).violations


def attach_thresholds(spark: SparkSession, folder: str, cfg: CycleConfig = DEFAULT) -> DataFrame:
    """The unmapped-concept table with its current thresholds attached."""
    run = ThresholdRun(spark, folder, cfg)
    uc = run.t.table("uc_output", ["site", "measure", "check_type", "check_name", "total_rows",
                                   "unmapped_rows", "unmapped_prop"])
    out = thresholds.attach_thresholds(uc, run.borrowed.filter(F.col("check_type") == "uc"))
    return out.select("site", "measure", "check_type", "check_name", "total_rows", "unmapped_rows",
                      "unmapped_prop", "threshold", "threshold_operator")


def check_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct (site, check type, check name) over all check result tables."""
    t = TableFolder(spark, folder)
    names = ["dc_output", "vc_output", "uc_output", "cfd_output", "fot_output", "bmc_output", "ecp_output"]
    return thresholds.check_catalog([t[n] for n in names])


def two_sided_thresholds(spark: SparkSession, folder: str) -> DataFrame:
    """Default thresholds with lower and upper limits side by side."""
    return thresholds.two_sided(TableFolder(spark, folder)["threshold_limits"])


def recompute_thresholds_tracked(spark: SparkSession, folder: str, cfg: CycleConfig = DEFAULT) -> DataFrame:
    """Thresholds recomputed from review, previous cycle, anomaly and standard values, with their source."""
    run = ThresholdRun(spark, folder, cfg)
    history = run.t["thresholds_history"]
    previous = history.filter(F.col("database_version") == cfg.previous_version)
    return thresholds.recompute_tracked(run.limits, history.select("site"), previous, run.review,
                                        date_thresholds(date_outliers(run.t["dp_output"], cfg)), cfg.current_version)


def date_outliers(dp_output: DataFrame, cfg: CycleConfig = DEFAULT) -> DataFrame:
    """Each site's share of implausible dates beside its check's cut-offs."""
    check = ["check_type", "check_name", "check_name_app"]
    stats = anomaly.group_stats(dp_output.select("site", *check, "prop_implausible"), check, "prop_implausible")
    return anomaly.detect_outliers(stats, "prop_implausible", check, p=cfg.outlier_p, tail="both").select(
        "site", *check, "prop_implausible", "mean_val", "median_val", "sd_val", "mad_val", "range_val", "total_ct",
        "analysis_eligible", "lower_tail", "upper_tail", "anomaly_yn")


def date_thresholds(outliers: DataFrame) -> DataFrame:
    """The upper cut-off of each eligible check, once, as its 'gt' threshold."""
    return (outliers.filter("upper_tail IS NOT NULL")
            .groupBy("check_type", "check_name", "check_name_app").agg(F.max("upper_tail").alias("threshold"))
            .withColumn("threshold_operator", F.lit("gt")))


def dp_outlier_flags(spark: SparkSession, folder: str, cfg: CycleConfig = DEFAULT) -> DataFrame:
    """Flag implausible shares of dates, and write the checks' upper thresholds (table dp_thresholds)."""
    flagged = date_outliers(TableFolder(spark, folder)["dp_output"], cfg)
    new_run(spark, folder, "date-thresholds").write("dp_thresholds", date_thresholds(flagged))
    return flagged


def threshold_history_append(spark: SparkSession, folder: str, cfg: CycleConfig = DEFAULT) -> DataFrame:
    """Append this cycle's defaults for every site to the threshold history table.

    The history table lasts from run to run; the first run creates it from
    the folder's history. Rows are kept once each, so a rerun adds nothing.
    """
    t = TableFolder(spark, folder)
    path = lasting_table(spark, folder, "thresholds_history")
    source = t.table("thresholds_history", HISTORY_COLUMNS)
    current = read_lasting(spark, path) or source
    new = thresholds.history_rows(current.select("site"), t["threshold_limits"], cfg.current_version)
    return append_distinct(new.select(*HISTORY_COLUMNS), path, initial=source).select(*HISTORY_COLUMNS)


# --- report tables ------------------------------------------------------------

def violations_with_metadata(spark: SparkSession, folder: str, cfg: CycleConfig = DEFAULT) -> DataFrame:
    """Violation list with check types and rounded values."""
    return ThresholdRun(spark, folder, cfg).with_metadata


def issues_by_check_type(spark: SparkSession, folder: str, cfg: CycleConfig = DEFAULT) -> DataFrame:
    """Sites with issues and issue counts per check type."""
    run = ThresholdRun(spark, folder, cfg)
    return reports.issues_by_check_type(run.with_metadata, run.limits)


def sites_per_check(spark: SparkSession, folder: str, cfg: CycleConfig = DEFAULT) -> DataFrame:
    """Distinct violating sites per check application."""
    return reports.sites_per_check(ThresholdRun(spark, folder, cfg).with_metadata)


def issues_per_site(spark: SparkSession, folder: str, cfg: CycleConfig = DEFAULT) -> DataFrame:
    """Issues per site now and in the previous cycle's review."""
    run = ThresholdRun(spark, folder, cfg)
    prev = run.t.table("issue_review", ["site", "version"]).filter(F.col("version") == cfg.previous_version)
    return reports.issues_per_site(run.violations, prev)


def new_or_recurring_issues(spark: SparkSession, folder: str, cfg: CycleConfig = DEFAULT) -> DataFrame:
    """Current violations marked new or recurring, with the trend since the previous cycle's violation."""
    run = ThresholdRun(spark, folder, cfg)
    return reports.new_or_recurring(run.with_metadata, run.t["violations_previous"]).select(
        "site", "check_type", "check_name_app", "threshold", "threshold_operator",
        "value_output", "value_prev", "status", "trend")


def checks_without_threshold(spark: SparkSession, folder: str, cfg: CycleConfig = DEFAULT) -> DataFrame:
    """Check applications with values but no threshold, totals excluded."""
    run = ThresholdRun(spark, folder, cfg)
    return reports.checks_without_threshold([run.applied_uc, run.applied_dc])


def expected_vs_unexpected(spark: SparkSession, folder: str, cfg: CycleConfig = DEFAULT) -> DataFrame:
    """Violations split into expected and unexpected ones."""
    out = reports.split_expected(ThresholdRun(spark, folder, cfg).violations, cfg.expected_pattern,
                                 cfg.expected_apps)
    return out.select("site", "check_name", "check_name_app", "value_output", "expected")


def prior_study_issues(spark: SparkSession, folder: str, cfg: CycleConfig = DEFAULT) -> DataFrame:
    """Previous-cycle review decisions of the study application."""
    ir = TableFolder(spark, folder).table("issue_review", ["site", "check_name_app", "finalflag", "app", "version"])
    return ir.filter((F.col("app") == cfg.flag1_app) & (F.col("version") == cfg.previous_version)) \
        .select("site", "check_name_app", "finalflag")
