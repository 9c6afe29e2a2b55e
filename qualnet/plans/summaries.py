"""Cross-site summary jobs and site masking."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qualnet.config import DEFAULT, CycleConfig
from qualnet.operators import conformance, large_n, masking
from qualnet.plans.checks import cfd_with_totals, dc_cycle_change
from qualnet.sources.tables import TableFolder


def _t(spark, folder):
    return TableFolder(spark, folder)


DC_GROUP = ["domain", "check_name", "application", "check_type", "check_name_app"]


def dc_large_n_wide(spark: SparkSession, folder: str, cfg: CycleConfig = DEFAULT) -> DataFrame:
    """Cross-site statistics of cycle change beside each site row; totals passed through."""
    dc = dc_cycle_change(spark, folder, cfg).select(
        "site", "domain", "check_name", "check_type", "application", "check_name_app", "prop_total_change")
    return large_n.summarize_wide(dc, "prop_total_change", DC_GROUP)


def uc_large_n_long(spark: SparkSession, folder: str) -> DataFrame:
    """Cross-site statistics of unmapped proportions as pseudo-site rows."""
    uc = _t(spark, folder).table("uc_output", ["site", "measure", "check_name", "check_type", "unmapped_prop"])
    return large_n.summarize_long(uc, "unmapped_prop", ["measure", "check_name", "check_type"])


def fot_large_n_time(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly cross-site mean and median of row counts as pseudo-site rows."""
    fot = _t(spark, folder).table("fot_output", ["site", "check_name", "month_end", "row_cts"])
    fot = fot.withColumn("row_cts", F.col("row_cts").cast("double"))
    return large_n.summarize_time(fot, "row_cts", ["check_name", "month_end"])


def vc_viol_share_large_n(spark: SparkSession, folder: str) -> DataFrame:
    """Violation share per site and conformance check with cross-site statistics."""
    share = large_n.violation_share(_t(spark, folder)["vc_output"])
    return large_n.summarize_wide(share, "prop_viol",
                                  ["table_application", "measurement_column", "check_type", "check_name"])


def cfd_person_visit_large_n(spark: SparkSession, folder: str, cfg: CycleConfig = DEFAULT) -> DataFrame:
    """Person and visit documentation summaries side by side, totals appended."""
    cfd = cfd_with_totals(spark, folder, cfg).select(
        "site", "check_desc", "check_name", "visit_type", "fact_pts_prop", "fact_visits_prop")
    out = large_n.person_visit_summary(cfd, ["check_desc", "check_name", "visit_type"])
    names = ["median_val", "mean_val", "q1", "q3", "max_val", "min_val"]
    return out.select("site", "check_desc", "check_name", "visit_type", "fact_pts_prop", "fact_visits_prop",
                      *[n + "_pts" for n in names], *[n + "_visits" for n in names])


def mask_sites(spark: SparkSession, folder: str, seed: int | None = None,
               cfg: CycleConfig = DEFAULT) -> DataFrame:
    """Cycle-change table with masked site labels."""
    mask = masking.site_mask(_t(spark, folder).table("dc_output", ["site"]), seed)
    dc = dc_cycle_change(spark, folder, cfg).select("site", "check_name", "application", "prop_total_change")
    return masking.attach_mask(dc, mask).select("site", "check_name", "application", "prop_total_change",
                                                 "sitenum", "site_anon")


def vs_vc_props(spark: SparkSession, folder: str) -> DataFrame:
    """Both conformance property tables in one frame (for summaries)."""
    vc = _t(spark, folder)["vc_output"]
    return conformance.value_set_props(vc, "vs").unionByName(conformance.vocabulary_props(vc, "vc"),
                                                              allowMissingColumns=True)
