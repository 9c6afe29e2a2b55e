"""Language-model scores: a log-bilinear neural model over word pairs of the whole corpus.

Words are counted over all training documents. As many of the most frequent
words as the square root of the corpus's length have vectors of their own, so
the model grows with the corpus; any other word shares those of its ending. A
log-bilinear network predicts each word from the one before it: the product of
the one's context vector and the other's target vector is the logarithm of the
pair's weight. It is fitted in numpy by noise-contrastive estimation on the
pair counts of all training documents. With one side's vectors held fixed, each
word of the other side is a problem of its own, so Spark deals the words out in
blocks, first contexts, then targets, and again. Batched matrix products then
normalise over all words. A rare word's probability is its ending's times its
smoothed share of that ending's words.

Word and pair counts stay distributed; tasks and the driver hold vectors only.
Frequent words are looked up in the task; all others are joined with the counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from qualnet.llm.words import U64, Words, find_words, pieces
from qualnet.session import ensure_checkpoint_dir

SMOOTHING = 0.1
#: Word endings with vectors of their own, for words that have none.
ENDINGS = 256
WIDTH = 32
NOISE = 20
#: How often both sides' vectors are fitted in turn, and the steps of each fit.
ROUNDS = 3
STEPS = 16
#: Strength of the pull towards zero, in pairs; it keeps vectors of words with few pairs small.
PULL = 2.0
#: Tokens scored by one batch of products.
PRODUCTS = 1 << 15
#: Cells of a dense block of pair counts.
BLOCK_CELLS = 1 << 18
#: Most frequent words that tasks look up themselves (12 bytes each).
MAX_LOOKUP = 400_000
#: Words that a task counts together before it hands the counts to Spark.
HELD_WORDS = 1 << 22
#: Pairs that a task counts together; most are distinct, so that holding more saves little.
HELD_PAIRS = 1 << 21

END = np.int64(-1)
_ANY_ENDING = -1


def endings(words: Words) -> np.ndarray:
    """The last two bytes of each word as a number, A-Z lower-cased."""
    lower = np.arange(256)
    lower[65:91] += 32
    last = lower[words.data[words.end - 1]]
    before = np.where(words.end - words.begin > 1, lower[words.data[np.maximum(words.end - 2, 0)]], 0)
    return (before << 8) | last


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: list[tuple[np.ndarray, np.ndarray]] = []
    docs = n = 0

    def counted() -> pa.RecordBatch:
        words, at, times = np.unique(np.concatenate([x for x, _ in held]), return_index=True, return_counts=True)
        return pa.RecordBatch.from_arrays(
            [pa.array(words.view(np.int64)), pa.array(np.concatenate([x for _, x in held])[at].astype(np.int32)), pa.array(times)],
            ["word", "ending", "n"])

    for batch in pieces(batches):
        words = find_words(batch.column("text"))
        docs += batch.num_rows
        n += len(words.hashes)
        held.append((words.hashes, endings(words)))
        if n >= HELD_WORDS:
            yield counted()
            held, n = [], 0
    if n:
        yield counted()
    if docs:
        yield pa.RecordBatch.from_arrays([pa.array([END]), pa.array([_ANY_ENDING], pa.int32()), pa.array([docs])],
                                         ["word", "ending", "n"])


@dataclass
class Vocabulary:
    """What tasks need to class words: all of bounded size."""

    words: np.ndarray  # sorted hashes of the frequent words
    counts: np.ndarray
    word_class: np.ndarray  # class of each frequent word, or -1 for that of its ending
    ending_class: np.ndarray
    end_class: int

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Position of each word among the frequent ones, and whether it is one."""
        at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        return at, self.words[at] == hashes

    def sequences(self, words: Words, at: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Class of every token, an end after each text, and the class before it: before a text's first, an end."""
        n_texts = len(words.first) - 1
        own = np.where(known, self.word_class[at], -1)
        own = np.where(own < 0, self.ending_class[endings(words)], own)
        token = np.full(len(own) + n_texts, self.end_class)
        token[np.arange(len(own)) + np.repeat(np.arange(n_texts), np.diff(words.first))] = own
        return token, np.roll(token, 1)


def _vocabulary(counts: DataFrame, n_own: int) -> tuple[Vocabulary, np.ndarray]:
    """Choose the frequent words and the classes, ``n_own`` of them single words; also returns each class's smoothed size."""
    by_count = counts.groupBy("n").agg(F.count("*").alias("words")).orderBy(F.desc("n")).limit(MAX_LOOKUP).toPandas()
    within = by_count.n[by_count.words.cumsum() <= MAX_LOOKUP]
    least = int(within.min()) if len(within) else 1 << 62
    frequent = counts.filter(F.col("n") >= least).toPandas()
    words, n = frequent.word.to_numpy(np.int64).view(U64), frequent.n.to_numpy(np.int64)
    order = np.argsort(words)
    words, n, ending = words[order], n[order], frequent.ending.to_numpy()[order]
    is_end = words == np.array(END).view(U64)
    # Words first: an ending counts without the words that are classes themselves.
    top = np.argsort(-n, kind="stable")
    top = top[~is_end[top]][:n_own]
    left = np.zeros(1 << 16)
    shares = counts.filter(F.col("ending") >= 0).groupBy("ending").agg(
        F.sum(F.col("n") + F.lit(SMOOTHING)).cast("double").alias("size")).toPandas()
    left[shares["ending"]] = shares["size"]
    np.subtract.at(left, ending[top], n[top] + SMOOTHING)
    best = np.argsort(-left, kind="stable")[:ENDINGS]
    # Single words come first, then endings, all other endings together, and the end of a text.
    sizes = np.concatenate([n[top], left[best], [left.sum() - left[best].sum()], [n[is_end].sum()]])
    word_class, ending_class = np.full(len(words), -1), np.full(1 << 16, len(sizes) - 2)
    word_class[top] = np.arange(len(top))
    ending_class[best] = len(top) + np.arange(len(best))
    word_class[is_end] = len(sizes) - 1
    smoothed = np.ones(len(sizes))
    # One unseen word in each class of words.
    smoothed[len(top):-1] = np.maximum(sizes[len(top):-1], 0) + SMOOTHING
    if not len(words):
        words, n, word_class = np.zeros(1, U64), np.zeros(1, np.int64), np.full(1, -1)
    return Vocabulary(words, n, word_class, ending_class, len(sizes) - 1), smoothed


def fit_rows(seen: np.ndarray, own: np.ndarray, other: np.ndarray, fixed: int, noise: np.ndarray, prior: np.ndarray) -> np.ndarray:
    """Fit the vectors ``own`` of one side's words to the other side's by noise-contrastive estimation.

    ``seen`` and ``noise`` say how often each pair occurs in the data and is to be expected as noise,
    ``prior`` is the logarithm of the noise's share. The expectation is exact, so there is no sampling
    error. Component ``fixed`` of the vectors is left as it is.
    """
    own = own.copy()
    scale = 1 / (seen.sum(1, keepdims=True) + PULL)
    mean, square = np.zeros_like(own), np.zeros_like(own)
    both = seen + noise
    for step in range(1, STEPS + 1):
        is_data = own @ other.T
        np.subtract(prior, is_data, out=is_data)
        with np.errstate(over="ignore"):  # a weight beyond all numbers stands for a pair that is surely noise
            np.exp(is_data, out=is_data)
        is_data += 1
        np.divide(both, is_data, out=is_data)
        is_data -= seen
        slope = (is_data @ other + PULL * own) * scale
        slope[:, fixed] = 0
        mean += 0.2 * (slope - mean)
        square += 0.05 * (slope ** 2 - square)
        rate = 0.2 * (1 - step / (STEPS + 1)) * np.sqrt(1 - 0.95 ** step) / (1 - 0.8 ** step)
        own -= rate * mean / (np.sqrt(square) + 1e-6)
    return own


def _pair_counts(texts: DataFrame, vocabulary, size: int) -> DataFrame:
    """How often each class followed each other one, over all texts: before, after, n."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        n = 0

        def counted() -> pa.RecordBatch:
            cells, times = np.unique(np.concatenate(held), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(cells), pa.array(times)], ["cell", "n"])

        for batch in pieces(batches):
            words = find_words(batch.column("text"))
            token, before = vocabulary.value.sequences(words, *vocabulary.value.find(words.hashes))
            held.append(before * size + token)
            n += len(token)
            if n >= HELD_PAIRS:
                yield counted()
                held, n = [], 0
        if n:
            yield counted()

    cells = texts.mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n"))
    return cells.select(F.floor(F.col("cell") / size).cast("int").alias("before"),
                        (F.col("cell") % size).cast("int").alias("after"), "n").checkpoint()


def _vectors(found: DataFrame, vectors: np.ndarray) -> np.ndarray:
    """Collect one side's vectors; words without pairs keep theirs."""
    table = found.toArrow().combine_chunks()
    vectors = vectors.copy()
    if table.num_rows:
        found = np.concatenate([x.flatten().to_numpy() for x in table["vector"].chunks])
        vectors[table["word"].to_numpy()] = found.reshape(-1, vectors.shape[1])
    return vectors


def fit(pairs: DataFrame, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Context and target vectors of all ``size`` classes, from how often they follow each other.

    Context vectors carry a weight of their own and a 1, target vectors a 1 and their weight.
    """
    context = pairs.sparkSession.sparkContext
    total = np.zeros(size)
    sums = pairs.groupBy("after").agg(F.sum("n").alias("n")).toPandas()
    total[sums["after"]] = sums["n"]
    share = (total + 1) / (total.sum() + size)
    random = np.random.default_rng(9)
    vectors = {side: random.normal(0, 0.3, (size, WIDTH + 2)).astype(np.float32) for side in ("before", "after")}
    vectors["before"][:, WIDTH:] = 0, 1
    vectors["after"][:, WIDTH] = 1
    vectors["after"][:, WIDTH + 1] = np.log(share)
    rows = max(1, BLOCK_CELLS // size)
    # Every token follows another, so classes are as frequent before as after.
    shared = context.broadcast(share)

    def side(own: str, other: str, fixed: int) -> None:
        known = context.broadcast((vectors[own], vectors[other]))

        def fit_block(table: pa.Table) -> pa.Table:
            mine, theirs = known.value
            at, partner, n = (table[c].to_numpy() for c in (own, other, "n"))
            words, row = np.unique(at, return_inverse=True)
            seen = np.zeros((len(words), size), np.float32)
            seen[row, partner] = n
            q = shared.value
            if own == "before":
                noise, prior = seen.sum(1, keepdims=True) * q * NOISE, np.log(q * NOISE)[None, :]
            else:
                noise, prior = total_pairs * q[words][:, None] * q * NOISE, np.log(q[words] * NOISE)[:, None]
            found = fit_rows(seen, mine[words], theirs, fixed, noise.astype(np.float32), prior.astype(np.float32))
            starts = np.arange(len(words) + 1, dtype=np.int32) * found.shape[1]
            return pa.table({"word": words, "vector": pa.ListArray.from_arrays(pa.array(starts), pa.array(found.ravel()))})

        # An explicit number of partitions keeps Spark from joining blocks, which are small but take long.
        dealt = pairs.withColumn("block", F.floor(F.col(own) / rows)).repartition(-(-size // rows), "block")
        blocks = dealt.groupBy("block").applyInArrow(fit_block, "word int, vector array<float>")
        vectors[own] = _vectors(blocks, vectors[own])

    total_pairs = float(total.sum())
    for _ in range(ROUNDS):
        side("before", "after", WIDTH + 1)
        side("after", "before", WIDTH)
    return vectors["before"], vectors["after"]


def _normalised(spark: SparkSession, before: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Context vectors whose weights make the probabilities of all words after each context sum to 1."""
    known = spark.sparkContext.broadcast((before, after))
    rows = max(1, BLOCK_CELLS // len(after))

    def normalise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        contexts, targets = known.value
        for batch in batches:
            for block in batch.column(0).to_pylist():
                at = np.arange(block * rows, min((block + 1) * rows, len(contexts)))
                scores = contexts[at] @ targets.T
                most = scores.max(1)
                total = most + np.log(np.exp(scores - most[:, None]).sum(1, dtype=np.float64))
                yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total)], ["word", "total"])

    n_blocks = -(-len(before) // rows)
    found = spark.range(n_blocks).mapInArrow(normalise, "word long, total double").toPandas()
    before = before.copy()
    before[found["word"], WIDTH] -= found["total"]
    return before


def score_documents(docs: DataFrame, training: Column) -> DataFrame:
    """Score every document by the model and by smoothed word frequencies.

    ``docs`` needs doc_id and text; other columns are ignored. ``training``
    tells from which rows to learn. A text's tokens are its words and one end.
    Returns one row for each row of docs: doc_id, n_tokens, n_known (tokens
    that occur in training), train_tokens, base_score (log10 probability by word
    frequencies) and score (log10 probability by the model).

    A NULL or empty text has only its end. Without any training row nothing is
    known, and scores rest on smoothing. An empty table gives an empty result.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    context = docs.sparkSession.sparkContext
    texts = docs.filter(F.coalesce(training, F.lit(False))).select("text")
    counts = (texts.mapInArrow(_count, "word long, ending int, n long")
              .groupBy("word").agg(F.first("ending").alias("ending"), F.sum("n").alias("n")).checkpoint())
    size = counts.agg(F.count("*").alias("words"), F.coalesce(F.sum("n"), F.lit(0)).alias("tokens")).first()
    vocabulary, smoothed = _vocabulary(counts, isqrt(int(size.tokens)))
    vocabulary = context.broadcast(vocabulary)
    before, after = fit(_pair_counts(texts, vocabulary, len(smoothed)), len(smoothed))
    before = _normalised(docs.sparkSession, before, after)
    model = context.broadcast((before, after, np.log10(smoothed)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known_words, (contexts, targets, class_size) = vocabulary.value, model.value
        size_of = np.log10(known_words.counts + SMOOTHING)
        for batch in pieces(batches):
            words = find_words(batch.column("text"))
            at, known = known_words.find(words.hashes)
            token, before = known_words.sequences(words, at, known)
            ends = words.first + np.arange(len(words.first))

            def per_text(values: np.ndarray, cuts: np.ndarray) -> np.ndarray:
                return np.diff(np.concatenate([[0], np.cumsum(values)])[cuts])

            by_token = np.concatenate([np.einsum("ij,ij->i", contexts[before[k:k + PRODUCTS]], targets[token[k:k + PRODUCTS]])
                                       for k in range(0, len(token), PRODUCTS)])
            classes = per_text(by_token.astype(np.float64) / np.log(10), ends)
            is_class = known & (known_words.word_class[at] >= 0)
            plain = np.where(known, size_of[at], 0)
            # Words that are no class themselves: their share of their class.
            inner = np.where(is_class, 0, plain - class_size[token[np.arange(len(at)) + np.repeat(
                np.arange(batch.num_rows), np.diff(words.first))]])
            rare = np.flatnonzero(~known)
            cuts = np.searchsorted(rare, words.first).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(ends)), pa.array(per_text(known, words.first)),
                 pa.array(per_text(plain, words.first)), pa.array(classes + per_text(inner, words.first)),
                 pa.ListArray.from_arrays(pa.array(cuts), pa.array(words.hashes[rare].view(np.int64)))],
                ["doc_id", "n_tokens", "n_known", "plain", "modelled", "rare"])

    scored = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
              .mapInArrow(score, "doc_id long, n_tokens long, n_known long, plain double, modelled double, rare array<long>")
              .withColumn("row", F.monotonically_increasing_id()).checkpoint())
    rare = (scored.select("row", F.explode("rare").alias("word")).groupBy("row", "word").agg(F.count("*").alias("times"))
            .join(counts.select("word", "n"), "word", "left")
            .groupBy("row").agg(F.sum(F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + F.lit(SMOOTHING))).alias("rare_size"),
                                F.sum(F.when(F.col("n") > 0, F.col("times")).otherwise(0)).alias("rare_known")))
    end_count = counts.filter(F.col("word") == int(END)).agg(F.coalesce(F.max("n"), F.lit(0))).first()[0]
    whole = float(np.log10(size.tokens + SMOOTHING * (size.words + 1)))
    rare_size = F.coalesce("rare_size", F.lit(0.0))
    return scored.join(rare, "row", "left").select(
        "doc_id", "n_tokens",
        (F.col("n_known") + F.coalesce("rare_known", F.lit(0)) + F.lit(int(end_count > 0))).alias("n_known"),
        F.lit(int(size.tokens)).cast("long").alias("train_tokens"),
        (F.col("plain") + rare_size + F.lit(float(np.log10(end_count + SMOOTHING))) - F.col("n_tokens") * F.lit(whole))
        .alias("base_score"),
        (F.col("modelled") + rare_size).alias("score"))
