"""Mix sources to target weights, fitted to the word.

Documents are counted by source and exact length. Each source's budget is its
whole repeats plus a rest; the rest is met by taking a share of every length
and fitting what is then left by bounded-knapsack dynamic programming over the
remaining counts. Which documents of a length are taken is decided by a seeded
hash. Only counts enter the fitting, never documents.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from qualnet.functions.sequence import dense_sequence
from qualnet.session import ensure_checkpoint_dir

WEIGHTS = (5.0, 2.0, 1.0)
MAX_REPEATS = 3
#: Words of each budget that the dynamic programme fits exactly, at least; twice the longest document if that is more.
EXACT_WORDS = 1 << 15
#: Shelves over which the documents of one source and length are dealt, so that ranking them never meets in one task.
SHELVES = 256


def fit_lengths(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each length to take so that their words come as near below ``budget`` as possible."""
    taken = np.zeros(len(lengths), np.int64)
    exact = max(EXACT_WORDS, 2 * int(lengths.max(initial=0)))
    bulk = max(0, budget - exact)
    total = int((lengths * counts).sum())
    if bulk:
        # The same share of every length; what rounding leaves over is carried to the next shorter one.
        owed = 0.0
        for k in np.argsort(-lengths):
            owed += float(counts[k]) * float(lengths[k]) * bulk / total
            taken[k] = min(int(counts[k]), int(owed // lengths[k]))
            owed -= float(taken[k] * lengths[k])
    rest = budget - int((lengths * taken).sum())
    room = min(rest, 2 * exact)
    # by[s] is the first item with which s words can be reached; an item is a power of two of one length.
    items, by = [], np.full(room + 1, -1, np.int32)
    by[0] = 0
    for k in np.argsort(-lengths):
        left, size = int(min(counts[k] - taken[k], room // lengths[k])), 1
        while left > 0 and by[room] < 0:
            size = min(size, left)
            weight = size * int(lengths[k])
            items.append((k, size))
            if weight <= room:
                reached = np.flatnonzero((by[:room + 1 - weight] >= 0) & (by[weight:] < 0)) + weight
                by[reached] = len(items)
            left -= size
            size *= 2
    at = int(np.flatnonzero(by >= 0)[-1])
    while at:
        k, size = items[by[at] - 1]
        taken[k] += size
        at -= size * int(lengths[k])
    return taken


def _fit(table: pa.Table) -> pa.Table:
    lengths, counts = table.column("size").to_numpy(), table.column("n").to_numpy()
    taken = fit_lengths(lengths, counts, int(table.column("rest")[0].as_py()))
    return table.select(["source_no", "size"]).append_column("extra", pa.array(taken))


def targets(sources: DataFrame, weights: Sequence[float] = WEIGHTS) -> DataFrame:
    """Add each source's target in words: its weight's share, at most three times its size.

    What a source cannot take is shared by weight among the others, until none
    is above. ``sources`` has source_no (from 1) and source_size.
    """
    weight = F.element_at(F.array(*map(F.lit, weights)), ((F.col("source_no") - 1) % len(weights) + 1).cast("int"))
    sources = sources.withColumn("weight", weight)
    most = F.lit(MAX_REPEATS) * F.col("source_size")
    total = float(sources.agg(F.sum("source_size")).first()[0] or 0)
    # A source is full if its weight times the level is above its limit; filling sources only raises the level.
    level = 0.0
    while True:
        full = F.col("weight") * F.lit(level) >= most
        free = sources.agg(F.sum(F.when(full, most)).alias("full"), F.sum(F.when(~full, F.col("weight"))).alias("w")).first()
        new = (total - float(free.full or 0)) / free.w if free.w else level
        if new <= level:
            return sources.withColumn("target", F.least(F.col("weight") * F.lit(level), most.cast("double")))
        level = new


def _mix(docs: DataFrame, weights: Sequence[float], seed: int) -> DataFrame:
    """The rows of :func:`mix` with a hash of each text."""
    ensure_checkpoint_dir(docs.sparkSession)
    no_source = F.col("source").isNull()
    docs = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("source", F.lit("")).alias("source"),
        no_source.alias("no_source"),
        F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("size"),
        F.xxhash64("text").alias("text_hash"),
        F.pmod(F.xxhash64("doc_id", "text", F.lit(seed)), F.lit(SHELVES)).cast("int").alias("shelf")).checkpoint()
    shelves = docs.groupBy("no_source", "source", "size", "shelf").agg(F.count("*").alias("n")).checkpoint()
    sources = shelves.groupBy("no_source", "source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"))
    sources = targets(dense_sequence(sources, ["no_source", "source"], "source_no").checkpoint(), weights)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    sources = (sources.withColumn("repeats", whole.cast("long"))
               .withColumn("rest", F.round(F.col("target") - F.col("repeats") * F.col("source_size")).cast("long"))
               .drop("weight").checkpoint())
    lengths = (shelves.filter("size > 0").groupBy("no_source", "source", "size").agg(F.sum("n").alias("n"))
               .join(sources, ["no_source", "source"]).select("source_no", "size", "n", "rest"))
    extra = lengths.groupBy("source_no").applyInArrow(_fit, "source_no long, size long, extra long").filter("extra > 0")
    # Shelves are taken whole in order, up to the one in which the count ends; only there documents are ranked.
    before = F.sum("n").over(Window.partitionBy("source_no", "size").orderBy("shelf")) - F.col("n")
    plan = (shelves.join(sources.select("no_source", "source", "source_no"), ["no_source", "source"])
            .join(extra, ["source_no", "size"]).withColumn("quota", F.col("extra") - before).filter("quota > 0")
            .select("no_source", "source", "size", "shelf", "n", "quota").checkpoint())
    keys = ["no_source", "source", "size", "shelf"]
    dealt = docs.join(plan, keys, "left")
    ranked = (dealt.filter("quota < n").withColumn("place", F.row_number().over(
        Window.partitionBy(*keys).orderBy(F.xxhash64("doc_id", F.lit(seed + 1)), "doc_id", "text_hash")))
        .withColumn("more", (F.col("place") <= F.col("quota")).cast("long")))
    others = dealt.filter("quota IS NULL OR quota >= n").withColumn("more", F.col("quota").isNotNull().cast("long"))
    chosen = others.select("doc_id", "text_hash", "no_source", "source", "size", "more").unionAll(
        ranked.select("doc_id", "text_hash", "no_source", "source", "size", "more"))
    return (chosen.join(sources, ["no_source", "source"])
            .select("doc_id", "text_hash", "size", "source_size", "target",
                    (F.col("size") * (F.col("repeats") + F.col("more"))).alias("taken")))


def mix(docs: DataFrame, weights: Sequence[float] = WEIGHTS, seed: int = 7) -> DataFrame:
    """Choose how often each document enters a mix of as many words as ``docs`` has.

    ``docs`` needs doc_id, text and source; other columns are ignored. Sources
    in the order of their code points, NULL last, weigh 5, 2, 1 and so on.
    Returns one row for each row of docs: doc_id, size (words of the text),
    source_size, target and taken (words that the mix takes, repeats counted,
    at most three times the size).

    NULL, empty and blank texts have size 0 and give nothing. Rows that are
    equal in doc_id and size are taken in an arbitrary order among themselves,
    which changes no result. Reruns with a seed agree. An empty table gives an
    empty result.
    """
    return _mix(docs, weights, seed).drop("text_hash")


def mixed(docs: DataFrame, weights: Sequence[float] = WEIGHTS, seed: int = 7) -> DataFrame:
    """The documents of the mix with all their columns, and how often each enters (copies).

    Rules are those of :func:`mix`. Rows without a doc_id, or with the same one, enter by their own
    text; rows equal in both enter as often as the most taken of them. A column of docs named
    copies is replaced.
    """
    taken = (_mix(docs, weights, seed).filter("taken > 0")
             .groupBy(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_text"))
             .agg(F.max(F.col("taken") / F.col("size")).cast("int").alias("_copies")))
    columns = [docs[c] for c in docs.columns if c != "copies"]
    same = (F.xxhash64(docs["text"]) == taken["_text"]) & docs["doc_id"].cast("long").eqNullSafe(taken["_id"])
    return docs.join(taken, same).select(*columns, F.col("_copies").alias("copies"))
