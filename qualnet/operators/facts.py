"""Shared handling of clinical fact rows (condition occurrences)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ID = "condition_occurrence_id"

#: Rows that one task groups at once, so that its memory does not grow with the table.
TASK_ROWS = 500_000


def distinct_facts(facts: DataFrame, columns: Sequence[str | Column]) -> DataFrame:
    """Distinct fact rows, projected to ``columns`` (plus the occurrence id).

    Fact rows that share an occurrence id are exact copies of each other, so
    the distinct (id, projection) pairs are one per distinct row. Projecting
    before the de-duplicating shuffle keeps wide text columns (source values
    can be very long) out of it.
    """
    return facts.select(F.col(ID), *columns).repartition(grouping_tasks(facts), ID).distinct()


def grouping_tasks(facts: DataFrame) -> int:
    """Over how many tasks to deal the facts when they are grouped: in proportion to their number."""
    rows = facts.count()
    return max(1, -(-rows // TASK_ROWS), min(facts.sparkSession.sparkContext.defaultParallelism, rows // 10_000))


def kept_type(excluded_type: str, type_col: str = "condition_type") -> Column:
    """True unless the fact's type is ``excluded_type`` (trimmed, any case)."""
    return F.lower(F.trim(F.col(type_col))) != F.lit(excluded_type.lower())


def fact_profile(facts: DataFrame, excluded_type: str = "EHR problem list",
                 concept_col: str = "condition_concept_id",
                 date_col: str = "condition_start_date") -> DataFrame:
    """Distinct facts counted per site, person, start year and three flags.

    Flags: ``unmapped`` (concept id 0), ``no_visit`` (no visit id) and
    ``kept`` (type is not ``excluded_type``); ``n`` counts distinct facts.
    The unmapped-by-year and missing-visit checks both derive from it, so a
    cycle run de-duplicates the facts once (the profile is written and read
    back) instead of once per check. It is far smaller than the facts: one
    row per person, year and flag combination.
    """
    keys = ["site", "person_id", "year_date", "unmapped", "no_visit", "kept"]
    rows = distinct_facts(facts, ["site", "person_id", F.year(date_col).alias("year_date"),
                                  (F.col(concept_col) == 0).alias("unmapped"),
                                  F.col("visit_occurrence_id").isNull().alias("no_visit"),
                                  kept_type(excluded_type).alias("kept")])
    return rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))


def utc_date(ts: str | Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_seconds(c) / F.lit(86400)).cast("int"))
