"""The ancestor table of a vocabulary, from its direct 'Is a' links."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qualnet.session import ensure_checkpoint_dir

PAIR = ["ancestor_concept_id", "descendant_concept_id"]


def parent_links(concept: DataFrame) -> DataFrame:
    """Direct (ancestor, descendant) pairs of standard concepts, by valid 'Is a' relationships.

    A relationship names the parent by vocabulary and code. One that names no
    standard concept leads nowhere, one that names several leads to all of them.
    """
    standard = concept.filter("standard_concept = 'S'")
    named = standard.select(F.col("concept_id").alias("descendant_concept_id"), F.explode("relationships").alias("link")) \
        .filter("link.relationship_id = 'Is a' AND link.invalid_reason IS NULL") \
        .select("descendant_concept_id", "link.vocabulary_id", "link.concept_code").distinct()
    parents = standard.select(F.col("concept_id").alias("ancestor_concept_id"), "vocabulary_id", "concept_code")
    return named.join(parents, ["vocabulary_id", "concept_code"]).select(*PAIR).distinct()


def ancestor_closure(links: DataFrame) -> DataFrame:
    """All pairs of different concepts that links lead between, with the fewest links in between.

    Reach doubles with every round: once all pairs up to n links apart are
    known, those up to 2n apart follow by joining the pairs exactly n links apart
    with all others. A hierarchy of depth d thus takes log2(d) rounds, each joining
    only the newest, farthest pairs. Cycles end by themselves, since a known pair is never
    found again. Every round is written to the checkpoint folder.
    """
    ensure_checkpoint_dir(links.sparkSession)
    farthest = links.filter("ancestor_concept_id != descendant_concept_id").distinct().withColumn("levels", F.lit(1)).checkpoint()
    rounds, reach = [farthest], 1
    while not farthest.isEmpty():
        known = reduce(DataFrame.unionAll, rounds)
        upper = known.select(F.col("ancestor_concept_id"), F.col("descendant_concept_id").alias("middle"), F.col("levels").alias("more"))
        lower = farthest.select(F.col("ancestor_concept_id").alias("middle"), "descendant_concept_id")
        found = (lower.join(upper, "middle").filter("ancestor_concept_id != descendant_concept_id")
                 .groupBy(*PAIR).agg((F.min("more") + reach).alias("levels")))
        rounds.append(found.join(known, PAIR, "left_anti").checkpoint())
        reach *= 2
        farthest = rounds[-1].filter(F.col("levels") == reach)
    return reduce(DataFrame.unionAll, rounds)


def concept_ancestors(concept: DataFrame) -> DataFrame:
    """The ancestor table of all standard concepts, each also its own ancestor at level 0."""
    own = concept.filter("standard_concept = 'S'").select(
        F.col("concept_id").alias("ancestor_concept_id"), F.col("concept_id").alias("descendant_concept_id"), F.lit(0).alias("levels"))
    return own.unionAll(ancestor_closure(parent_links(concept))).withColumnRenamed("levels", "min_levels_of_separation")
