"""Check post-processing jobs: one dashboard-ready table per check."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qualnet.config import DEFAULT, CycleConfig
from qualnet.operators import (
    anomaly,
    best_concept,
    conformance,
    cycle_change,
    expected_concepts,
    fact_doc,
    facts_over_time,
    missing_visit,
    unmapped,
)
from qualnet.plans.output import new_run
from qualnet.sources.tables import TableFolder


def _t(spark: SparkSession, folder: str) -> TableFolder:
    return TableFolder(spark, folder)


# --- data-cycle change -------------------------------------------------------

def dc_cycle_change(spark: SparkSession, folder: str, cfg: CycleConfig = DEFAULT) -> DataFrame:
    """Previous vs current cycle counts per site and check, with network totals."""
    return cycle_change.cycle_change(_t(spark, folder)["dc_output"], cfg.previous_version,
                                     cfg.current_version)


def _dc_site_rows(spark, folder, cfg):
    return dc_cycle_change(spark, folder, cfg).filter(F.col("site") != "total")


def dc_group_stats(spark: SparkSession, folder: str, cfg: CycleConfig = DEFAULT) -> DataFrame:
    """Cross-site statistics of cycle change per check type and application."""
    rows = _dc_site_rows(spark, folder, cfg).select("site", "check_type", "application", "check_name",
                                                    "prop_total_change")
    out = anomaly.group_stats(rows, ["check_type", "application"], "prop_total_change")
    return out.select("site", "check_type", "application", "check_name", "prop_total_change",
                      *anomaly.STAT_COLUMNS[:-1], "analysis_eligible")


def dc_outlier_flags(spark: SparkSession, folder: str, cfg: CycleConfig = DEFAULT) -> DataFrame:
    """Outlier flag of each site's cycle change within its application."""
    rows = _dc_site_rows(spark, folder, cfg)
    stats = anomaly.group_stats(rows, ["check_type", "application"], "prop_total_change")
    return anomaly.detect_outliers(stats, "prop_total_change", "application",
                                   p=cfg.outlier_p, tail=cfg.outlier_tail)


def dc_outlier_plot_clip(spark: SparkSession, folder: str, cfg: CycleConfig = DEFAULT) -> DataFrame:
    """Cycle change with ``plot_prop`` clipped to the non-outlier range."""
    dc = dc_cycle_change(spark, folder, cfg)
    flagged = dc_outlier_flags(spark, folder, cfg)
    totals = dc.filter(F.col("site") == "total")
    return anomaly.clip_outliers_for_plot(flagged, totals)


# --- conformance ------------------------------------------------------------

def vs_violation_props(spark: SparkSession, folder: str) -> DataFrame:
    """Value-set violations and proportions per vocabulary and accepted flag."""
    return conformance.value_set_props(_t(spark, folder)["vc_output"], "vs")


def vc_violation_props(spark: SparkSession, folder: str) -> DataFrame:
    """Vocabulary violations, proportions and distinct violating concepts."""
    return conformance.vocabulary_props(_t(spark, folder)["vc_output"], "vc")


def vc_vs_violation_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Violation rollup per site and check for both conformance check types."""
    vc = _t(spark, folder)["vc_output"]
    vs = conformance.violation_rollup(conformance.value_set_props(vc, "vs"))
    voc = conformance.violation_rollup(conformance.vocabulary_props(vc, "vc"))
    return vs.unionByName(voc)


# --- unmapped concepts --------------------------------------------------------

def uc_with_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Unmapped concepts per site and measure with network totals."""
    return unmapped.uc_with_totals(_t(spark, folder)["uc_output"])


def uc_grouped_copy(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the unmapped-concept results as the grouped table, written as its own table."""
    uc = _t(spark, folder)["uc_output"].select(*unmapped.UC_COLUMNS)
    return new_run(spark, folder, "grouped").write("uc_grpd_pp", uc)


def uc_by_year_props(spark: SparkSession, folder: str, cfg: CycleConfig = DEFAULT) -> DataFrame:
    """Unmapped condition share per site and year, from the condition facts."""
    counts = unmapped.uc_by_year_from_facts(_t(spark, folder)["condition_facts"], cfg.current_version)
    return unmapped.uc_by_year_props(counts)


def uc_unmapped_from_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Unmapped-concept check computed from the condition facts, with a total."""
    return unmapped.uc_from_facts(_t(spark, folder)["condition_facts"])


# --- missing visit ids, fact documentation ------------------------------------

def mf_visit_missing(spark: SparkSession, folder: str) -> DataFrame:
    """Missing visit ids on condition facts per site and measure, with totals."""
    return missing_visit.missing_visit_from_facts(_t(spark, folder)["condition_facts"])


def cfd_with_totals(spark: SparkSession, folder: str, cfg: CycleConfig = DEFAULT) -> DataFrame:
    """Fact documentation with network totals, labels and short descriptions."""
    return fact_doc.cfd_with_totals(_t(spark, folder)["cfd_output"], cfg.current_version)


def multi_application_unpivot(spark: SparkSession, folder: str) -> DataFrame:
    """Fact-documentation proportions as one value row per application."""
    return fact_doc.application_unpivot(_t(spark, folder)["cfd_output"],
                                        {"_visits": "fact_visits_prop", "_person": "fact_pts_prop"})


# --- facts over time ---------------------------------------------------------

def fot_site_heuristic(spark: SparkSession, folder: str) -> DataFrame:
    """Seasonal heuristic per site and check."""
    return facts_over_time.site_heuristic(_t(spark, folder)["fot_output"])


def fot_network_heuristic(spark: SparkSession, folder: str) -> DataFrame:
    """Seasonal heuristic of network-wide monthly counts (site 'all')."""
    return facts_over_time.network_heuristic(_t(spark, folder)["fot_output"])


def fot_heuristic_table(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct union of site and network heuristic rows."""
    return facts_over_time.heuristic_table(_t(spark, folder)["fot_output"])


def fot_heuristic_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Heuristic summary statistics per domain, check and site."""
    return facts_over_time.heuristic_summary(fot_heuristic_table(spark, folder))


def fot_distance_from_network(spark: SparkSession, folder: str) -> DataFrame:
    """Distance of each site's monthly heuristic from the network's."""
    return facts_over_time.distance_from_network(fot_heuristic_table(spark, folder))


def fot_monthly_ratios(spark: SparkSession, folder: str, cfg: CycleConfig = DEFAULT) -> DataFrame:
    """Monthly persons-per-10,000 ratios with cross-site median and mean."""
    return facts_over_time.monthly_ratios(_t(spark, folder)["fot_output"], cfg.denom_mult)


def fot_counts_from_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly facts-over-time counts per site from the condition facts."""
    return facts_over_time.monthly_counts_from_facts(_t(spark, folder)["condition_facts"])


# --- best mapped concepts, expected concepts ------------------------------

def bmc_assign(spark: SparkSession, folder: str, conceptset: DataFrame) -> DataFrame:
    """Best / not-best flag per best-mapped-concept row."""
    return best_concept.bmc_assign(_t(spark, folder)["bmc_output"], conceptset)


def bmc_assign_with_totals(spark: SparkSession, folder: str, conceptset: DataFrame) -> DataFrame:
    """Best-concept assignment with network totals per concept."""
    return best_concept.bmc_assign_with_totals(_t(spark, folder)["bmc_output"], conceptset)


def bmc_rollup(spark: SparkSession, folder: str, conceptset: DataFrame) -> DataFrame:
    """Best-concept share per site and check with zero rows and totals."""
    return best_concept.bmc_rollup(bmc_assign(spark, folder, conceptset))


def bmc_rollup_rows_persons(spark: SparkSession, folder: str, conceptset: DataFrame) -> DataFrame:
    """Best and not-best rows and persons per site and check."""
    return best_concept.bmc_rollup_rows_persons(bmc_assign(spark, folder, conceptset))


def bmc_conceptset_catalog(spark: SparkSession, folder: str, conceptset: DataFrame) -> DataFrame:
    """Concept list joined to each check's distinct descriptions."""
    return best_concept.conceptset_catalog(_t(spark, folder)["bmc_output"], conceptset)


def bmc_group_stats(spark: SparkSession, folder: str, conceptset: DataFrame) -> DataFrame:
    """Cross-site statistics of the best-row share per check (best rows only)."""
    rows = bmc_rollup(spark, folder, conceptset).filter(F.col("include_new") == 1)
    return anomaly.group_stats(rows, ["check_name", "check_desc", "check_type"], "best_row_prop")


def bmc_outlier_flags(spark: SparkSession, folder: str, conceptset: DataFrame,
                      cfg: CycleConfig = DEFAULT) -> DataFrame:
    """Outlier flag of each site's best-row share per check."""
    return anomaly.detect_outliers(bmc_group_stats(spark, folder, conceptset), "best_row_prop",
                                   "check_name", p=cfg.outlier_p, tail=cfg.outlier_tail)


def concept_level_rollup(levels: DataFrame, chosen_prefixes: tuple[str, ...]) -> DataFrame:
    """Rows and proportions of the chosen concept levels per site and check."""
    chosen = None
    for p in chosen_prefixes:
        c = F.col("level").startswith(p)
        chosen = c if chosen is None else (chosen | c)
    return best_concept.concept_level_rollup(levels, chosen)


def ecp_category(spark: SparkSession, folder: str, categories: DataFrame) -> DataFrame:
    """Expected-concept rows with their category and person label."""
    return expected_concepts.ecp_category(_t(spark, folder)["ecp_output"], categories)


def ecp_group_stats(spark: SparkSession, folder: str, categories: DataFrame) -> DataFrame:
    """Cross-site statistics of expected-concept proportions per check and category."""
    rows = ecp_category(spark, folder, categories).select(
        "site", "check_name", "check_cat", "cohort_denominator", "prop_with_concept")
    out = anomaly.group_stats(rows, ["check_name", "check_cat"], "prop_with_concept")
    return out.select("site", "check_name", "check_cat", "cohort_denominator", "prop_with_concept",
                      *anomaly.STAT_COLUMNS)


def ecp_outlier_flags(spark: SparkSession, folder: str, categories: DataFrame,
                      cfg: CycleConfig = DEFAULT) -> DataFrame:
    """Outlier flag of each site's expected-concept proportion per check."""
    return anomaly.detect_outliers(ecp_group_stats(spark, folder, categories), "prop_with_concept",
                                   "check_name", p=cfg.outlier_p, tail=cfg.outlier_tail)


def thresholds_from_flags(bmc_flags: DataFrame, ecp_flags: DataFrame,
                          dp_flags: DataFrame | None = None) -> DataFrame:
    """One-sided thresholds from flagged rows: lower for bmc and ecp, upper for dp."""
    bmc = anomaly.anomaly_thresholds(bmc_flags, "check_type", "lt", "_rows", "rows")
    ecp = anomaly.anomaly_thresholds(ecp_flags.withColumn("check_type", F.lit("ecp")), "check_type", "lt",
                                     "_person", "person")
    out = bmc.unionByName(ecp)
    if dp_flags is not None:
        out = out.unionByName(anomaly.anomaly_thresholds(dp_flags, "check_type", "gt", None, "rows"))
    return out


def anomaly_thresholds(spark: SparkSession, folder: str, conceptset: DataFrame,
                       categories: DataFrame, dp_flags: DataFrame | None = None,
                       cfg: CycleConfig = DEFAULT) -> DataFrame:
    """One-sided thresholds from anomaly bounds: lower for bmc and ecp, upper for dp."""
    return thresholds_from_flags(bmc_outlier_flags(spark, folder, conceptset, cfg),
                                 ecp_outlier_flags(spark, folder, categories, cfg), dp_flags)
