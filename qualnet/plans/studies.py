"""Study jobs: concept sets from code lists, a de-identified extract, and checks computed from raw facts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qualnet.config import DEFAULT, CycleConfig
from qualnet.functions.nulls import ratio
from qualnet.functions.sequence import dense_sequence
from qualnet.operators import codesets, concordance, large_n
from qualnet.operators.concepts import CONCEPT_COLUMNS, descendant_counts
from qualnet.operators.facts import utc_date
from qualnet.plans.output import new_run
from qualnet.sources.store import RunFolder
from qualnet.sources.tables import TableFolder, read_spec_csv

CODESET_SCHEMA = "concept_id bigint, concept_name string, concept_code string, vocabulary_id string"


def codeset_build_job(spark: SparkSession, folder: str, out: RunFolder | None = None) -> DataFrame:
    """Turn all code lists into sets of standard concepts with their descendants, and publish them.

    CSV files for reviewers: each list's source concepts and standard concepts
    (a sub-folder per list) and the merged set of all lists. The table
    ``codeset_descendant_counts`` reports the concepts below each standard one.
    """
    t, out = TableFolder(spark, folder), out or new_run(spark, folder, "codesets")
    concept = t["concept"]
    listed = codesets.listed_concepts(t["source_codes"], concept)
    out.write_csv("codeset_source_concepts", listed.select("codeset", *CONCEPT_COLUMNS).distinct(), by=["codeset"])
    targets = out.write("codeset_targets", codesets.standard_targets(listed, concept))
    out.write_csv("codeset_standard_concepts", targets, by=["codeset"])
    members = out.write("codeset_members", codesets.with_descendants(targets, concept))
    out.write_csv("codesets_merged", members.select(*CONCEPT_COLUMNS).distinct())
    out.write("codeset_descendant_counts", descendant_counts(members))
    return members.select("codeset", *CONCEPT_COLUMNS).distinct()


def study_extract_job(spark: SparkSession, folder: str, codeset: str = "any_chronic", codeset_csv: str | None = None,
                      cfg: CycleConfig = DEFAULT, out: RunFolder | None = None) -> DataFrame:
    """De-identified facts of the year before each person's first condition of a code set.

    ``codeset_csv`` names a reviewed set; without it the set is built from the
    code list ``codeset`` and written as CSV first. Persons are numbered from 1
    in id order. The table ``study_crosswalk`` keeps their ids, apart from the
    extract, which holds neither ids nor dates.
    """
    t, out = TableFolder(spark, folder), out or new_run(spark, folder, "study-extract")
    if codeset_csv is None:
        chosen = codesets.concept_sets(t["source_codes"].filter(F.col("codeset") == codeset), t["concept"])
        codeset_csv = out.write_csv("study_codeset", chosen.select(*CONCEPT_COLUMNS))
    codes = read_spec_csv(spark, codeset_csv, CODESET_SCHEMA)
    facts = t.table("condition_facts", ["condition_occurrence_id", "person_id", "site", "condition_concept_id",
                                        "visit_occurrence_id", "condition_start_date", "condition_end_date"])
    index = (facts.join(codes, facts["condition_concept_id"] == codes["concept_id"], "left_semi")
             .groupBy("person_id").agg(F.min("condition_start_date").alias("index_date")))
    births = t["person"].select("person_id", utc_date("birth_datetime").alias("birth_date"))
    # Written first: joining a stored table, Spark can split a person who has very many facts.
    crosswalk = out.write("study_crosswalk", dense_sequence(index.join(births, "person_id"), ["person_id"], "person_number"))
    rows = facts.join(crosswalk, "person_id") \
        .filter(F.datediff("index_date", "condition_start_date").between(0, cfg.lookback_days))
    ages = [F.datediff(date, "birth_date").alias(age) for date, age in (
        ("condition_start_date", "condition_start_age"), ("condition_end_date", "condition_end_age"),
        ("index_date", "index_age"))]
    return rows.select("condition_occurrence_id", "person_number", "site", "condition_concept_id",
                       "visit_occurrence_id", *ages).distinct()


def expected_concepts_from_facts(spark: SparkSession, folder: str, cfg: CycleConfig = DEFAULT) -> DataFrame:
    """Share of each site's persons who have a condition of each concept group, from the raw facts.

    Groups are the code lists' concept sets. Shares are given among all persons
    of the site and among those with a visit; sites and groups without any
    such person have a row too.
    """
    t = TableFolder(spark, folder)
    sets = codesets.concept_sets(t["source_codes"], t["concept"]) \
        .select("codeset", F.col("concept_id").alias("condition_concept_id")).distinct()
    conditions = t["condition_facts"].groupBy("person_id", "condition_concept_id").agg(
        F.max(F.col("visit_occurrence_id").isNotNull()).alias("visit"))
    per_person = conditions.join(sets, "condition_concept_id", "left").groupBy("person_id").agg(
        F.max("visit").alias("visit"), F.collect_set("codeset").alias("groups"))
    persons = t.table("person", ["person_id", "site"]).join(per_person, "person_id", "left")
    # One more entry per person, without a group, counts the denominators in the same pass.
    entries = F.concat(F.array(F.lit(None).cast("string")), F.coalesce("groups", F.array().cast("array<string>")))
    counts = persons.select("site", "visit", F.explode(entries).alias("concept_group")) \
        .groupBy("site", "concept_group").agg(F.count(F.lit(1)).alias("all"), F.count_if("visit").alias("visited"))
    whole = counts.filter(F.col("concept_group").isNull()).select(
        "site", F.col("all").alias("persons_all"), F.col("visited").alias("persons_visited"))
    groups = t["source_codes"].select(F.col("codeset").alias("concept_group")).distinct()
    # The result is this grid: every site with every group.
    grid = whole.crossJoin(groups).join(counts, ["site", "concept_group"], "left")
    rows = grid.select("site", "concept_group", F.inline(F.array(*[
        F.struct(F.lit(label).alias("cohort_denominator"), F.col(f"persons_{n}").alias("persons"),
                 F.coalesce(F.col(n), F.lit(0)).cast("bigint").alias("persons_with_concept"))
        for label, n in (("all patients", "all"), ("patients with a visit", "visited"))])))
    return rows.select("site", F.lit("ecp").alias("check_type"), F.lit(cfg.current_version).alias("database_version"),
                       F.concat(F.lit("ecp_"), "concept_group").alias("check_name"), "concept_group",
                       "cohort_denominator", "persons", "persons_with_concept",
                       ratio("persons_with_concept", "persons").alias("prop_with_concept"))


def dcon_cycle_job(spark: SparkSession, folder: str, cfg: CycleConfig = DEFAULT, out: RunFolder | None = None) -> DataFrame:
    """Concordance of problem lists and encounter diagnoses through the whole cycle.

    Writes the post-processed table (seven shares per site and for the network)
    and the cross-site summary, and returns the summary.
    """
    t, out = TableFolder(spark, folder), out or new_run(spark, folder, "concordance")
    counts = concordance.diagnosis_source_counts(t["condition_facts"], t["person"], cfg.current_version)
    shares = out.write("dcon_output_pp", concordance.concordance(counts))
    return out.write("dcon_output_ln", large_n.summarize_wide(shares, "prop", ["cohort", "check_name"])).drop("check_desc")
