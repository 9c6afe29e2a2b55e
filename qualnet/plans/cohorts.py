"""Cohort jobs over the clinical tables (person, condition_facts)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qualnet.config import DEFAULT, CycleConfig
from qualnet.functions.nulls import round_half
from qualnet.operators import cohort, reports
from qualnet.plans.output import new_run
from qualnet.sources.tables import TableFolder

FACT_ID = "condition_occurrence_id"


def _t(spark, folder):
    return TableFolder(spark, folder)


def distinct_persons(spark: SparkSession, folder: str) -> DataFrame:
    """Exact number of distinct persons with condition facts (NULL counts once)."""
    return cohort.distinct_count(_t(spark, folder).table("condition_facts", ["person_id"]), "person_id")


def approx_persons_per_site(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct persons per site (HyperLogLog++, mergeable partial sketches)."""
    f = _t(spark, folder).table("condition_facts", ["site", "person_id"])
    return f.groupBy("site").agg(F.approx_count_distinct("person_id", rsd).cast("bigint").alias("approx_persons"))


def person_crosswalk(spark: SparkSession, folder: str) -> DataFrame:
    """Sequence number per distinct person id, in id order."""
    return cohort.crosswalk(_t(spark, folder).table("person", ["person_id"]), "person_id", "person_seq")


def replace_person_id(spark: SparkSession, folder: str) -> DataFrame:
    """Condition facts with person ids replaced by crosswalk numbers."""
    facts = _t(spark, folder).table("condition_facts", [
        FACT_ID, "person_id", "site", "condition_concept_id", "condition_start_date",
        "condition_end_date", "visit_occurrence_id"])
    return cohort.replace_id(facts, "person_id", person_crosswalk(spark, folder), "person_seq")


def dates_to_ages(spark: SparkSession, folder: str) -> DataFrame:
    """Condition facts with dates turned into ages in days."""
    t = _t(spark, folder)
    facts = t.table("condition_facts", [FACT_ID, "person_id", "site", "condition_concept_id",
                                        "visit_occurrence_id", "condition_start_date", "condition_end_date"])
    out = cohort.dates_to_ages(facts, t.table("person", ["person_id", "birth_datetime"]))
    return out.select(FACT_ID, "person_id", "site", "condition_concept_id", "visit_occurrence_id",
                      "condition_start_age", "condition_end_age")


def scrub_person_info(spark: SparkSession, folder: str) -> DataFrame:
    """De-identified condition facts: ages instead of dates, crosswalk ids."""
    t = _t(spark, folder)
    facts = t.table("condition_facts", [FACT_ID, "person_id", "site", "condition_concept_id",
                                        "visit_occurrence_id", "condition_start_date", "condition_end_date"])
    return cohort.scrub(facts, t["person"])


def add_site(spark: SparkSession, folder: str) -> DataFrame:
    """Each fact with its person's site."""
    t = _t(spark, folder)
    out = cohort.add_site(t.table("condition_facts", [FACT_ID, "person_id", "site"]),
                          t.table("person", ["person_id", "site"]))
    return out.select(FACT_ID, "person_id", "person_site")


def lookback_facts(spark: SparkSession, folder: str, cfg: CycleConfig = DEFAULT) -> DataFrame:
    """Facts within the lookback window before each person's latest fact date.

    The dates are written first: joining a stored table, Spark can split a
    person who has very many facts.
    """
    facts = _t(spark, folder).table("condition_facts", [FACT_ID, "person_id", "condition_start_date"])
    index = new_run(spark, folder, "lookback").write("latest_fact_dates", cohort.latest_date_index(facts, "condition_start_date"))
    out = cohort.lookback_facts(facts, index, cfg.lookback_days, "condition_start_date")
    return out.select(FACT_ID, "person_id", "condition_start_date", "index_date")


def cohort_attrition(spark: SparkSession, folder: str, since: dt.date = dt.date(2020, 1, 1)) -> DataFrame:
    """Persons left after each cohort-building step, suppressed, with percent retained."""
    t = _t(spark, folder)
    persons = t.table("person", ["person_id"]).distinct()
    facts = t.table("condition_facts", ["person_id", "condition_concept_id", "condition_start_date"])
    mapped = F.col("condition_concept_id") != 0
    per = facts.groupBy("person_id").agg(
        F.max(mapped.cast("int")).alias("_mapped"),
        F.max((mapped & (F.col("condition_start_date") >= F.lit(since))).cast("int")).alias("_recent"),
        F.lit(1).alias("_any"))
    j = persons.join(per, "person_id", "left")
    counts = j.agg(F.count(F.lit(1)).alias("s1"), F.count("_any").alias("s2"),
                   F.count(F.when(F.col("_mapped") == 1, 1)).alias("s3"),
                   F.count(F.when(F.col("_recent") == 1, 1)).alias("s4"))
    labels = ["all persons", "with a condition", "with a mapped condition",
              f"mapped condition since {since.year}"]
    steps = counts.select(F.inline(F.array(*[
        F.struct(F.lit(i + 1).alias("step"), F.lit(lab).alias("label"), F.col(f"s{i + 1}").alias("n"))
        for i, lab in enumerate(labels)])))
    return reports.attrition(steps)


def site_stratification(spark: SparkSession, folder: str) -> DataFrame:
    """Persons with conditions per site, suppressed, with percent of all persons."""
    f = _t(spark, folder).table("condition_facts", ["site", "person_id"])
    per_site = f.groupBy("site").agg(F.count_distinct("person_id").alias("_n"))
    total = f.agg(F.count_distinct("person_id").alias("_total"))
    j = per_site.crossJoin(F.broadcast(total))  # total is one row (a global aggregate)
    return j.select("site", cohort.suppress("_n").cast("bigint").alias("n"),
                    round_half(F.lit(100.0) * F.col("_n") / F.col("_total"), 1).alias("pct"))


def demographic_crosstab(spark: SparkSession, folder: str) -> DataFrame:
    """Persons with conditions by race code and sex, small counts suppressed."""
    t = _t(spark, folder)
    persons = t.table("person", ["person_id", "gender_source_value", "race_source_value"])
    with_facts = persons.join(t.table("condition_facts", ["person_id"]).distinct(), "person_id", "left_semi")
    return reports.persons_by_sex_and_race(with_facts)


def condition_facts_dedup_validate(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct valid condition facts; bad rows go to a quarantine table with a reason.

    All checked rows are written once, parted by reason, so the facts are
    shuffled once for both; the few bad ones are then copied to the quarantine.
    """
    t, out = _t(spark, folder), new_run(spark, folder, "checked-facts")
    rows = cohort.checked_facts(t["condition_facts"], t["person"])
    checked = out.write("condition_facts_checked", rows, by=["reason"])
    out.write("condition_facts_quarantine", checked.filter("reason IS NOT NULL"))
    return checked.filter("reason IS NULL").drop("reason")
