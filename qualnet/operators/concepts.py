"""Concept sets over a vocabulary: lookup, standardisation, expansion.

The vocabulary has three tables: ``concept`` (concept_id, concept_name,
concept_code, vocabulary_id, invalid_reason), ``concept_ancestor``
(ancestor_concept_id, descendant_concept_id; the closure, self pairs
included) and ``concept_relationship`` (concept_id_1, concept_id_2,
relationship_id, invalid_reason). A concept or relationship is valid when
its invalid_reason is NULL. Every operator is a chain of equi-joins on
concept ids; popular ancestors are skewed keys, which adaptive skew-join
splitting handles.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qualnet.functions.nulls import bind_rows

CONCEPT_COLUMNS = ["concept_id", "concept_name", "concept_code", "vocabulary_id"]


def descendants(codeset: DataFrame, concept: DataFrame, ancestor: DataFrame) -> DataFrame:
    """Distinct descendant concept rows of the set's concept ids."""
    ids = codeset.select(F.col("concept_id").alias("ancestor_concept_id")).distinct()
    desc = ancestor.join(ids, "ancestor_concept_id").select(
        F.col("descendant_concept_id").alias("concept_id")).distinct()
    return concept.join(desc, "concept_id").select(*CONCEPT_COLUMNS).distinct()


def concepts_from_codes(codes: DataFrame, vocabularies: Sequence[str], concept: DataFrame) -> DataFrame:
    """Valid concepts whose code is listed, within the given vocabularies."""
    c = concept.filter(F.col("vocabulary_id").isin(*vocabularies) & F.col("invalid_reason").isNull())
    return c.join(codes.select("concept_code").distinct(), "concept_code").select(*CONCEPT_COLUMNS)


def concepts_from_ids(ids: DataFrame, concept: DataFrame, valid_only: bool = True) -> DataFrame:
    """Concept rows of the given ids, optionally valid ones only."""
    c = concept.filter(F.col("invalid_reason").isNull()) if valid_only else concept
    return c.join(ids.select("concept_id").distinct(), "concept_id") \
        .select("concept_id", "concept_name", "vocabulary_id", "invalid_reason")


def maps_to(relationship: DataFrame) -> DataFrame:
    return relationship.filter((F.col("relationship_id") == "Maps to") & F.col("invalid_reason").isNull()) \
        .select("concept_id_1", "concept_id_2")


def standardize(concepts: DataFrame, concept: DataFrame, relationship: DataFrame) -> DataFrame:
    """Follow valid 'Maps to' relationships to existing targets, keeping the source tag."""
    src = concepts.select("concept_id", "vocabulary_id").distinct()
    m = src.join(maps_to(relationship), src["concept_id"] == F.col("concept_id_1"))
    target = concept.select(F.col("concept_id").alias("std_concept_id"),
                            F.col("concept_name").alias("std_concept_name"))
    out = m.join(target, F.col("concept_id_2") == F.col("std_concept_id"))
    return out.select(src["concept_id"], src["vocabulary_id"], "std_concept_id", "std_concept_name").distinct()


def expand_annotated(std_concepts: DataFrame, concept: DataFrame, ancestor: DataFrame) -> DataFrame:
    """Descendants of each standard concept, tagged with the ancestor they came from."""
    anc = std_concepts.select(F.col("std_concept_id").alias("ancestor_concept_id")).distinct()
    desc = ancestor.join(anc, "ancestor_concept_id").select(
        "ancestor_concept_id", F.col("descendant_concept_id").alias("concept_id"))
    return desc.join(concept.select("concept_id", "concept_name"), "concept_id") \
        .select("ancestor_concept_id", "concept_id", "concept_name").distinct()


def codeset_coverage(codes: DataFrame, vocabularies: Sequence[str], concept: DataFrame,
                     relationship: DataFrame) -> DataFrame:
    """One row: distinct codes, found concepts, mapped found concepts, standard targets."""
    found = concepts_from_codes(codes, vocabularies, concept)
    mapped = found.select("concept_id").distinct().join(
        maps_to(relationship), F.col("concept_id") == F.col("concept_id_1"))
    targets = mapped.join(concept.select(F.col("concept_id").alias("_t")),
                          F.col("concept_id_2") == F.col("_t"))
    n_codes = codes.agg(F.count_distinct("concept_code").alias("source_codes"))
    n_found = found.agg(F.count_distinct("concept_id").alias("found"))
    n_mapped = mapped.agg(F.count_distinct("concept_id").alias("mapped"))
    n_std = targets.agg(F.count_distinct("_t").alias("standard"))
    # Four one-row global counts placed side by side (one output row).
    return n_codes.crossJoin(n_found).crossJoin(n_mapped).crossJoin(n_std)


def candidate_vocabularies(code_lists: DataFrame, desc_col: str = "description",
                           list_col: str = "list_name") -> DataFrame:
    """Vocabularies named by a trailing '(WORD)' in each list's descriptions.

    ICD10CM also suggests ICD10.
    """
    word = F.regexp_extract(F.col(desc_col), r"\(([^()\s]+)\)\s*$", 1)
    v = code_lists.select(list_col, word.alias("vocabulary_id")).filter(F.col("vocabulary_id") != "")
    extra = v.filter(F.col("vocabulary_id") == "ICD10CM").select(list_col, F.lit("ICD10").alias("vocabulary_id"))
    return v.union(extra).distinct()


def merge_sets(sets: Sequence[DataFrame], concept: DataFrame | None = None,
               ancestor: DataFrame | None = None, expand: bool = False) -> DataFrame:
    """Distinct union of standardised sets, optionally expanded, without the std_ prefix."""
    merged = bind_rows(*[s.select("std_concept_id", "std_concept_name") for s in sets]).distinct()
    if expand:
        return expand_annotated(merged, concept, ancestor).select("concept_id", "concept_name").distinct()
    return merged.select(F.col("std_concept_id").alias("concept_id"),
                         F.col("std_concept_name").alias("concept_name"))


def descendant_counts(expanded: DataFrame) -> DataFrame:
    """Distinct descendants per ancestor, largest first."""
    return expanded.groupBy("ancestor_concept_id").agg(F.count_distinct("concept_id").alias("n")) \
        .orderBy(F.desc("n"), "ancestor_concept_id")
