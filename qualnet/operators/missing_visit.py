"""Missing visit identifiers (mf) on fact rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from qualnet.functions.nulls import na_sum, ratio, round_half, with_app
from qualnet.functions.text import first_word
from qualnet.operators.facts import distinct_facts, kept_type

COUNTS = ["total_ct", "total_id", "total_visits", "missing_visits_total", "missing_visits_distinct"]


def missing_visit_from_facts(facts: DataFrame, excluded_type: str = "EHR problem list",
                             domain: str = "condition_occurrence") -> DataFrame:
    """Per site two measures -- all facts, and facts excluding one fact type.

    Counts per (site, measure): rows, distinct persons, rows with and
    without a visit id, and distinct persons with a row lacking one. Both
    measures are counted side by side, first per person (a map-side combined
    shuffle that splits a large site over many tasks) and then per site.
    """
    rows = distinct_facts(facts, ["site", "person_id",
                                  F.col("visit_occurrence_id").isNull().alias("no_visit"),
                                  kept_type(excluded_type).alias("kept")])
    return missing_visit_from_profile(rows.withColumn("n", F.lit(1)), domain)


def missing_visit_from_profile(profile: DataFrame, domain: str = "condition_occurrence") -> DataFrame:
    """The missing-visit check from counted distinct facts (``n`` each, flags ``no_visit``, ``kept``)."""
    measures = [("all conditions", None, F.lit(True)),
                ("conditions excluding problem list", domain, F.col("kept"))]

    def counted(rows: Column) -> Column:
        return F.coalesce(F.sum(F.when(rows, F.col("n"))), F.lit(0))

    per_person = profile.groupBy("site", "person_id").agg(*[
        count for k, (_, _, rows) in enumerate(measures)
        for count in (counted(rows).alias(f"n{k}"), counted(rows & F.col("no_visit")).alias(f"missing{k}"))])

    def persons(having: Column) -> Column:
        return F.count(F.when(having, F.col("person_id")))

    per_site = per_person.groupBy("site").agg(F.array(*[
        F.struct(F.lit(measure).alias("measure"), F.lit(of).cast("string").alias("domain"),
                 F.sum(f"n{k}").cast("bigint").alias("total_ct"),
                 persons(F.col(f"n{k}") > 0).alias("total_id"),
                 F.sum(F.col(f"n{k}") - F.col(f"missing{k}")).cast("bigint").alias("total_visits"),
                 F.sum(f"missing{k}").cast("bigint").alias("missing_visits_total"),
                 persons(F.col(f"missing{k}") > 0).alias("missing_visits_distinct"))
        for k, (measure, of, _) in enumerate(measures)]).alias("measures"))
    return missing_visit_pp(per_site.select("site", F.inline("measures")))


def missing_visit_pp(mf: DataFrame) -> DataFrame:
    """Add network totals, drop empty rows, rounded proportions and labels."""
    totals = (mf.groupBy("measure", "domain").agg(*[na_sum(c).alias(c) for c in COUNTS])
              .withColumn("site", F.lit("total")))
    cols = ["site", "measure", "domain", *COUNTS]
    out = mf.select(*cols).unionByName(totals.select(*cols)).filter(F.col("total_ct") != 0)
    out = out.select(
        *cols,
        round_half(ratio("total_visits", "total_ct"), 2).alias("prop_total_visits"),
        round_half(ratio("missing_visits_total", "total_ct"), 2).alias("prop_missing_visits_total"),
        F.concat(F.lit("mf_"), first_word("measure")).alias("check_name"))
    out = with_app(out, "_rows")
    return out.select("site", "measure", "domain", "check_name", *COUNTS,
                      "prop_total_visits", "prop_missing_visits_total", "check_name_app")
