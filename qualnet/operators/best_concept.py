"""Best mapped concept (bmc): share of rows mapped to a check's best concepts.

A concept set lists, per check, concepts with an ``include`` flag. The
flag's value says what the list means for that check: 1 lists the best
concepts, 0 lists the concepts that are not best. Concepts a check does not
list take the opposite flag.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qualnet.functions.nulls import ratio, with_app

BMC_COLUMNS = ["site", "check_type", "database_version", "check_name", "check_desc",
               "check_desc_short", "concept", "concept_rows", "concept_pts", "total_rows", "total_pts"]


def _designation(conceptset: DataFrame) -> DataFrame:
    return (conceptset.filter(F.col("include").isNotNull())
            .groupBy("check_name").agg(F.max(F.col("include").cast("int")).alias("count_best")))


def _flag(rows: DataFrame, conceptset: DataFrame) -> DataFrame:
    listed = conceptset.select("check_name", "concept", F.col("include").cast("int").alias("_include"))
    out = rows.join(listed, ["check_name", "concept"], "left")
    return out.withColumn("include_new", F.coalesce(F.col("_include"), F.lit(1) - F.col("count_best"))) \
        .drop("_include")


def bmc_assign(bmc_output: DataFrame, conceptset: DataFrame) -> DataFrame:
    """Keep rows of listed checks and flag each concept best (1) or not (0).

    A NULL concept never matches the list, so it takes the opposite flag.
    """
    rows = bmc_output.select(*BMC_COLUMNS).join(_designation(conceptset), "check_name")
    return _flag(rows, conceptset).select(*BMC_COLUMNS, "count_best", "include_new")


def bmc_assign_with_totals(bmc_output: DataFrame, conceptset: DataFrame) -> DataFrame:
    """:func:`bmc_assign` plus network rows (site 'total') per concept.

    Totals sum concept rows and persons over sites; their denominators sum
    each site's check totals once (over distinct site, check and totals).
    """
    rows = bmc_output.select(*BMC_COLUMNS).join(_designation(conceptset).select("check_name"),
                                                "check_name")
    denoms = (rows.select("site", "check_name", "total_rows", "total_pts").distinct()
              .groupBy("check_name").agg(F.sum("total_rows").alias("total_rows"),
                                         F.sum("total_pts").alias("total_pts")))
    keys = ["check_type", "database_version", "check_name", "check_desc", "check_desc_short", "concept"]
    totals = (rows.groupBy(*keys).agg(F.sum("concept_rows").alias("concept_rows"),
                                      F.sum("concept_pts").alias("concept_pts"))
              .join(denoms, "check_name").withColumn("site", F.lit("total")))
    allrows = rows.unionByName(totals.select(*BMC_COLUMNS))
    flagged = _flag(allrows.join(_designation(conceptset), "check_name"), conceptset)
    return flagged.select(*BMC_COLUMNS, "count_best", "include_new")


def bmc_rollup(assigned: DataFrame) -> DataFrame:
    """Best-row share per site and check, zero rows and network totals.

    A site whose groups all have include_new 0 gets an explicit include_new
    1 row with no best rows. Totals (site 'total', include_new NULL) sum
    best rows and denominators over the include_new 1 rows.
    """
    keys = ["site", "check_type", "database_version", "check_name", "check_desc", "total_rows"]
    sites = (assigned.groupBy("include_new", *keys)
             .agg(F.sum("concept_rows").alias("best_rows"))
             .withColumn("best_row_prop", ratio("best_rows", "total_rows")))
    zero = (sites.groupBy(*keys).agg(F.max("include_new").alias("_max"))
            .filter(F.col("_max") == 0)
            .select(*keys, F.lit(1).alias("include_new"), F.lit(0).cast("bigint").alias("best_rows"),
                    F.lit(0.0).alias("best_row_prop")))
    site_rows = sites.unionByName(zero)
    totals = (site_rows.filter(F.col("include_new") == 1)
              .groupBy("check_type", "database_version", "check_name", "check_desc")
              .agg(F.sum("best_rows").alias("best_rows"), F.sum("total_rows").alias("total_rows"))
              .select("*", ratio("best_rows", "total_rows").alias("best_row_prop"),
                      F.lit("total").alias("site"), F.lit(None).cast("int").alias("include_new")))
    out = site_rows.unionByName(totals)
    out = with_app(out, "_rows")
    return out.select("site", "include_new", "check_type", "database_version", "check_name",
                      "check_desc", "total_rows", "best_rows", "best_row_prop", "check_name_app")


def bmc_rollup_rows_persons(assigned: DataFrame) -> DataFrame:
    """Best and not-best rows and persons per site and check, with both shares."""
    keys = ["site", "check_type", "database_version", "check_name", "check_desc", "check_desc_short",
            "count_best", "include_new", "total_rows", "total_pts"]
    out = assigned.groupBy(*keys).agg(F.sum("concept_rows").alias("best_rows"),
                                      F.sum("concept_pts").alias("best_pts"))
    return out.select("*", ratio("best_rows", "total_rows").alias("best_row_prop"),
                      ratio("best_pts", "total_pts").alias("best_pts_prop"))


def conceptset_catalog(bmc_output: DataFrame, conceptset: DataFrame) -> DataFrame:
    """Concept list joined to each check's distinct descriptions (for display)."""
    desc = bmc_output.select("check_name", "check_desc", "check_desc_short").distinct()
    return (conceptset.select("check_name", "concept", F.col("include").cast("int").alias("include"))
            .join(desc, "check_name")
            .select("check_name", "concept", "include", "check_desc", "check_desc_short"))


def concept_level_rollup(levels: DataFrame, chosen) -> DataFrame:
    """Sum rows and row proportions of the chosen concept levels per site and check.

    ``levels`` has ``level``, ``level_rows`` and ``row_proportions``;
    ``chosen`` is a boolean column over ``level`` (NULL levels never count).
    The label lists the distinct chosen levels of the group, sorted and
    joined by ','.
    """
    keys = ["site", "database_version", "check_type", "check_name", "check_desc", "check_desc_short"]
    kept = levels.filter(F.coalesce(chosen, F.lit(False)))
    return kept.groupBy(*keys).agg(
        F.array_join(F.array_sort(F.collect_set("level")), ",").alias("level_label"),
        F.sum("level_rows").alias("level_rows"),
        F.sum("row_proportions").alias("row_proportions"))
