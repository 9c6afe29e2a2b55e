"""Domain concordance (dcon): overlap of two cohorts per site."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from qualnet.functions.nulls import ratio_or_zero, with_app

CHECK = ["check_type", "database_version", "check_name", "check_desc"]

# Derived cohort rows: name, numerator, denominator (over c1, c2, combined, tot).
DERIVED = [
    ("cohort_1_only", "c1 - combined", "tot"),
    ("cohort_2_only", "c2 - combined", "tot"),
    ("combined", "combined", "tot"),
    ("cohort_1_in_2", "combined", "c2"),
    ("cohort_2_denom", "c2 - combined", "c2"),
    ("cohort_2_in_1", "combined", "c1"),
    ("cohort_1_denom", "c1 - combined", "c1"),
]


def concordance(dcon_output: DataFrame) -> DataFrame:
    """Seven derived shares per site and check from cohort_1, cohort_2 and combined counts.

    Network totals (site 'total') sum each cohort over sites first. With
    tot = c1 + c2 - combined, each share divides its numerator by its own
    denominator; 0 when that is 0.
    """
    totals = (dcon_output.groupBy(*CHECK, "cohort").agg(F.sum("value").alias("value"))
              .withColumn("site", F.lit("total")))
    rows = dcon_output.select("site", *CHECK, "cohort", "value").unionByName(totals)
    wide = rows.groupBy("site", *CHECK).pivot("cohort", ["cohort_1", "cohort_2", "combined"]) \
        .agg(F.sum("value"))
    wide = wide.select("site", *CHECK, *[F.coalesce(F.col(c), F.lit(0)).alias(a) for c, a in
                                         (("cohort_1", "c1"), ("cohort_2", "c2"),
                                          ("combined", "combined"))])
    wide = wide.withColumn("tot", F.col("c1") + F.col("c2") - F.col("combined"))
    parts = [F.struct(F.lit(name).alias("cohort"), F.expr(num).cast("bigint").alias("value"),
                      ratio_or_zero(F.expr(num), F.col(den)).alias("prop"))
             for name, num, den in DERIVED]
    out = wide.select("site", *CHECK, F.inline(F.array(*parts)))
    return with_app(out, "_concordance")


def concordance_by_year(dcon_by_yr: DataFrame) -> DataFrame:
    """Share of each cohort group in its site-year's patients and visits.

    Network totals (site 'total') sum both counts per year and cohort.
    """
    keys = [c for c in CHECK if c in dcon_by_yr.columns]
    totals = (dcon_by_yr.groupBy(*keys, "yr", "cohort")
              .agg(F.sum("value_pts").alias("value_pts"), F.sum("value_visits").alias("value_visits"))
              .withColumn("site", F.lit("total")))
    cols = ["site", *keys, "yr", "cohort", "value_pts", "value_visits"]
    rows = dcon_by_yr.select(*cols).unionByName(totals.select(*cols))
    w = Window.partitionBy("site", "yr", *keys)
    return rows.select(*cols,
                       ratio_or_zero("value_pts", F.sum("value_pts").over(w)).alias("prop_pts"),
                       ratio_or_zero("value_visits", F.sum("value_visits").over(w)).alias("prop_visits"))


def diagnosis_source_counts(facts: DataFrame, person: DataFrame, version: str) -> DataFrame:
    """Persons per site on problem lists (cohort_1), in encounter diagnoses (cohort_2) and in both (combined)."""
    kind = F.lower("condition_type")
    flags = facts.groupBy("person_id").agg(F.max(kind == "ehr problem list").alias("listed"),
                                           F.max(kind == "ehr encounter diagnosis").alias("diagnosed"))
    cohorts = {"cohort_1": F.col("listed"), "cohort_2": F.col("diagnosed"),
               "combined": F.col("listed") & F.col("diagnosed")}
    counts = person.select("person_id", "site").join(flags, "person_id", "left").groupBy("site").agg(
        *[F.count_if(having).alias(name) for name, having in cohorts.items()])
    return counts.select("site", F.lit("dcon").alias("check_type"), F.lit(version).alias("database_version"),
                         F.lit("dcon_problems-encounters").alias("check_name"),
                         F.lit("problem lists and encounter diagnoses").alias("check_desc"),
                         F.inline(F.array(*[F.struct(F.lit(c).alias("cohort"), F.col(c).alias("value"))
                                            for c in cohorts])))
