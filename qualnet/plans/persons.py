"""Jobs on persons' conditions over time, and on the vocabulary that names them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from qualnet.operators import codesets, hierarchy, person_history
from qualnet.plans.output import new_run
from qualnet.sources.tables import TableFolder


def concept_ancestor_build(spark: SparkSession, folder: str) -> DataFrame:
    """The vocabulary's ancestor table, rebuilt from its direct links."""
    return hierarchy.concept_ancestors(TableFolder(spark, folder)["concept"])


def visit_prior_history(spark: SparkSession, folder: str) -> DataFrame:
    """Each visit with what the person had in the year before it."""
    return person_history.visit_history(TableFolder(spark, folder)["condition_facts"])


def active_persons_by_period(spark: SparkSession, folder: str) -> DataFrame:
    """Persons active in running periods, answered from one stored summary per site and month."""
    facts = TableFolder(spark, folder).table("condition_facts", ["site", "person_id", "condition_start_date"])
    out = new_run(spark, folder, "active-persons")
    return person_history.active_persons(out.write("monthly_person_sketches", person_history.monthly_person_sketches(facts)))


def condition_overlap_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """How far the study teams' condition groups coincide, for every pair of them."""
    t = TableFolder(spark, folder)
    return person_history.group_overlaps(t["condition_facts"], t["person"], codesets.concept_sets(t["source_codes"], t["concept"]),
                                         t["source_codes"])


def condition_era_build(spark: SparkSession, folder: str) -> DataFrame:
    """Continuous spans of each person's conditions."""
    return person_history.condition_eras(TableFolder(spark, folder)["condition_facts"])
