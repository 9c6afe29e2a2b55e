"""Code lists of study teams as sets of standard concepts.

The vocabulary is one table whose rows carry their own links: ``ancestor_codes``
holds the codes of a concept's ancestors in its vocabulary, ``relationships``
names related concepts by vocabulary and code. A code list has one row per code
(``codeset``, ``code``, ``description``). All text is compared exactly, and
repeated rows change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qualnet.operators.concepts import CONCEPT_COLUMNS, candidate_vocabularies

TERM = ["vocabulary_id", "concept_code"]


def listed_concepts(code_lists: DataFrame, concept: DataFrame) -> DataFrame:
    """Valid concepts with a listed code in one of the vocabularies that the list's descriptions name."""
    vocabularies = candidate_vocabularies(code_lists, list_col="codeset").filter(F.col("vocabulary_id").rlike(r"^\w+$"))
    codes = code_lists.select("codeset", F.col("code").alias("concept_code")).distinct()
    valid = concept.filter(F.col("invalid_reason").isNull())
    return codes.join(vocabularies, "codeset").join(valid, TERM).select("codeset", *CONCEPT_COLUMNS, "relationships")


def standard_targets(listed: DataFrame, concept: DataFrame) -> DataFrame:
    """The concepts, valid or not, that listed ones map to by a valid relationship; without one they drop out."""
    links = listed.select("codeset", F.explode("relationships").alias("link"))
    mapped = links.filter((F.col("link.relationship_id") == "Maps to") & F.col("link.invalid_reason").isNull())
    named = mapped.select("codeset", "link.vocabulary_id", "link.concept_code").distinct()
    return named.join(concept.select(*CONCEPT_COLUMNS), TERM).select("codeset", *CONCEPT_COLUMNS).distinct()


def with_descendants(targets: DataFrame, concept: DataFrame) -> DataFrame:
    """Every target and every concept below it, valid or not, tagged with the target's ``ancestor_concept_id``."""
    above = F.coalesce("ancestor_codes", F.array().cast("array<string>"))
    lines = concept.select(*CONCEPT_COLUMNS, F.explode(F.array_union(above, F.array("concept_code"))).alias("_above"))
    tops = targets.select("codeset", F.col("concept_id").alias("ancestor_concept_id"), "vocabulary_id",
                          F.col("concept_code").alias("_above"))
    return lines.join(tops, ["vocabulary_id", "_above"]).select("codeset", "ancestor_concept_id", *CONCEPT_COLUMNS)


def concept_sets(code_lists: DataFrame, concept: DataFrame) -> DataFrame:
    """The final set of each code list: one row per codeset and concept."""
    targets = standard_targets(listed_concepts(code_lists, concept), concept)
    return with_descendants(targets, concept).select("codeset", *CONCEPT_COLUMNS).distinct()
