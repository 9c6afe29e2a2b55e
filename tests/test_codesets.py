"""Concept sets from code lists, on a small made-up vocabulary."""

import pytest

from qualnet.operators import codesets
from qualnet.operators.concepts import descendant_counts

CONCEPT = ("concept_id long, concept_name string, vocabulary_id string, concept_code string, invalid_reason string, "
           "ancestor_codes array<string>, relationships array<struct<relationship_id: string, vocabulary_id: string, "
           "concept_code: string, invalid_reason: string>>")


@pytest.fixture(scope="module")
def concept(spark):
    def to(code, kind="Maps to", invalid=None):
        return (kind, "SNOMED", code, invalid)

    return spark.createDataFrame([
        (1, "top", "SNOMED", "A", None, ["A"], [to("A")]),
        (2, "below, no longer valid", "SNOMED", "B", "D", ["A", "B"], []),
        (3, "other", "SNOMED", "C", None, None, None),
        (11, "source", "ICD10CM", "x1", None, [], [to("A"), to("C", "Is a"), to("C", invalid="D"), to("absent")]),
        (12, "same code", "ICD10", "x1", None, [], [to("C")]),
        (13, "not valid", "ICD10CM", "x2", "U", [], [to("C")]),
        (14, "not named", "ICD9CM", "x1", None, [], [to("B")])], CONCEPT)


def test_sets_follow_named_vocabularies_and_valid_links(spark, concept):
    lists = spark.createDataFrame(
        [("one", "x1", "text (ICD9CM) more (ICD10CM) \t"), ("one", "x1", "text (ICD9CM) more (ICD10CM) \t"), ("one", "x2", None),
         ("two", "x1", "(ICD10)"), ("three", "X1", "(ICD10CM)"), ("four", "x1", "(ICD9CM) and text"), ("five", "x1", "(ICD 9CM)")],
        "codeset string, code string, description string")
    got = sorted((r.codeset, r.concept_id) for r in codesets.concept_sets(lists, concept).collect())
    assert got == [("one", 1), ("one", 2), ("one", 3), ("two", 3)]
    members = codesets.with_descendants(codesets.standard_targets(codesets.listed_concepts(lists, concept), concept), concept)
    assert [tuple(r) for r in descendant_counts(members).collect()] == [(1, 2), (3, 1)]


def test_no_lists_give_no_sets(spark, concept):
    none = spark.createDataFrame([], "codeset string, code string, description string")
    assert codesets.concept_sets(none, concept).count() == 0
