"""Unmapped concepts (uc): shares of rows whose concept is unmapped."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qualnet.functions.nulls import ratio, ratio_or_zero, with_app
from qualnet.operators.facts import distinct_facts

UC_COLUMNS = ["site", "measure", "check_type", "database_version", "check_name",
              "total_rows", "unmapped_rows", "unmapped_prop"]


def uc_with_totals(uc_output: DataFrame) -> DataFrame:
    """Site rows unchanged plus network totals per measure and check.

    Totals (site 'total') sum rows and unmapped rows over sites, skipping
    NULL (0 if none), with their own proportion (0 when there are no rows).
    """
    keys = ["measure", "check_type", "database_version", "check_name"]
    totals = (uc_output.groupBy(*keys)
              .agg(F.coalesce(F.sum("total_rows"), F.lit(0)).alias("total_rows"),
                   F.coalesce(F.sum("unmapped_rows"), F.lit(0)).alias("unmapped_rows"))
              .withColumn("unmapped_prop", ratio_or_zero("unmapped_rows", "total_rows"))
              .withColumn("site", F.lit("total")))
    out = uc_output.select(*UC_COLUMNS).unionByName(totals.select(*UC_COLUMNS))
    return with_app(out, "_rows")


def uc_by_year_props(uc_by_year: DataFrame) -> DataFrame:
    """Add ``prop_total`` = unmapped rows / rows per site, year and description."""
    return uc_by_year.withColumn("prop_total", ratio("total_unmapped_row_ct", "total_row_ct"))


def uc_by_year_from_facts(facts: DataFrame, version: str,
                          check_name: str = "uc_conditions",
                          concept_col: str = "condition_concept_id",
                          date_col: str = "condition_start_date") -> DataFrame:
    """Unmapped-concept counts per site and calendar year, from fact rows.

    A fact is unmapped when its concept id is 0. Exact repeated rows count
    once. The aggregation is partial on every partition before the
    shuffle on (site, year), so a site holding most facts costs one task's
    merge of per-partition counts, not of its rows.
    """
    rows = distinct_facts(facts, ["site", F.year(date_col).alias("year_date"),
                                  (F.col(concept_col) == 0).alias("unmapped")])
    return uc_by_year_from_profile(rows.withColumn("n", F.lit(1)), version, check_name)


def uc_by_year_from_profile(profile: DataFrame, version: str,
                            check_name: str = "uc_conditions") -> DataFrame:
    """Unmapped-concept counts per site and year from counted distinct facts (``n`` each)."""
    counts = profile.groupBy("site", "year_date").agg(
        F.sum("n").alias("total_row_ct"),
        F.coalesce(F.sum(F.when(F.col("unmapped"), F.col("n"))), F.lit(0)).alias("total_unmapped_row_ct"))
    return counts.select(
        "site", F.lit("uc").alias("check_type"), F.lit(version).alias("database_version"),
        F.col("year_date").cast("int").alias("year_date"), F.lit(check_name).alias("check_name"),
        F.col("total_row_ct").cast("bigint").alias("total_row_ct"),
        F.col("total_unmapped_row_ct").cast("bigint").alias("total_unmapped_row_ct"))


def uc_from_facts(facts: DataFrame, measure: str = "conditions",
                  check_name: str = "uc_conditions",
                  concept_col: str = "condition_concept_id") -> DataFrame:
    """Unmapped-concept check per site from fact rows, with a network total row."""
    rows = distinct_facts(facts, ["site", (F.col(concept_col) == 0).alias("_unmapped")])
    per_site = rows.groupBy("site").agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count(F.when(F.col("_unmapped"), 1)).alias("unmapped_rows"))
    total = per_site.agg(F.sum("total_rows").alias("total_rows"),
                         F.sum("unmapped_rows").alias("unmapped_rows")).withColumn("site", F.lit("total"))
    out = per_site.unionByName(total)
    out = out.select("site", F.lit(measure).alias("measure"), F.lit(check_name).alias("check_name"),
                     "total_rows", "unmapped_rows",
                     ratio("unmapped_rows", "total_rows").alias("unmapped_prop"))
    return with_app(out, "_rows")
