"""Document quality by a factorisation machine.

A document is a sparse vector of hashed words and of statistics of its text
(shares of letters, capitals, digits, marks and repeated words, word and line
lengths, size), each in steps. The model has a weight for every feature and a
low-rank weight for every pair of features. All pairs are scored in linear
time by the identity sum_i<j <v_i,v_j> x_i x_j = (|sum_i v_i x_i|^2 - sum_i |v_i x_i|^2) / 2.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from qualnet.llm.words import U64, find_words, pieces

WORD_BUCKETS = 1 << 16
STEPS = 16
RANK = 8
#: Labelled documents that the model is fitted on at most, chosen by a hash of their ids.
MAX_TRAINING_DOCS = 10_000
EPOCHS = 8
BATCH_DOCS = 128
REJECT_BELOW = 0.3

_edges = {
    "letters": [.3, .5, .6, .7, .75, .8, .85, .9], "capitals": [.001, .01, .02, .04, .08, .15, .3, .6],
    "digits": [.001, .003, .01, .03, .1, .3], "marks": [.005, .01, .02, .03, .05, .08, .12, .2, .3, .5],
    "repeats": [.05, .1, .2, .3, .4, .5, .6, .7, .8, .9], "word_bytes": [2, 3, 4, 5, 6, 7, 8, 10, 15],
    "line_words": [1, 3, 6, 10, 15, 25, 50, 100, 300], "words": [1, 5, 15, 40, 100, 250, 600, 1500, 5000],
}
FEATURES = WORD_BUCKETS + STEPS * len(_edges)

_kind = np.zeros((256, 4), bool)  # letter, capital, digit, other mark
_kind[[*range(65, 91), *range(97, 123), *range(128, 256)], 0] = True
_kind[65:91, 1] = True
_kind[48:58, 2] = True
_kind[33:127, 3] = ~_kind[33:127, 0] & ~_kind[33:127, 2]


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sparse features of the texts: document, feature and value, sorted by document."""
    words = find_words(texts)
    n = len(texts)
    count = np.diff(words.first)
    owner = np.repeat(np.arange(n), count).astype(U64)
    pairs, times = np.unique((owner << U64(32)) | (words.hashes >> U64(48)), return_counts=True)
    doc = (pairs >> U64(32)).astype(np.int64)
    size = np.maximum(np.diff(words.offsets), 1)
    distinct = np.bincount(doc, minlength=n)

    def share(kind: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(kind[words.data])])[words.offsets]) / size

    lines = np.diff(np.concatenate([[0], np.cumsum(words.data == 10)])[words.offsets]) + 1
    some = np.maximum(count, 1)
    values = [share(_kind[:, k]) for k in range(4)] + [1 - distinct / some, size / some, count / lines, count]
    steps = [WORD_BUCKETS + STEPS * k + np.digitize(value, edges)
             for k, (value, edges) in enumerate(zip(values, _edges.values()))]
    every = np.arange(n)
    doc = np.concatenate([doc, *[every] * len(steps)])
    order = np.argsort(doc, kind="stable")
    feature = np.concatenate([(pairs & U64(0xFFFFFFFF)).astype(np.int64), *steps])
    value = np.concatenate([times / np.sqrt(np.maximum(np.bincount(doc[:len(times)], times ** 2, n), 1))[doc[:len(times)]],
                            np.ones(n * len(steps))])
    return doc[order], feature[order], value[order].astype(np.float32)


def raw_scores(model: dict, doc: np.ndarray, feature: np.ndarray, value: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Scores before the logistic function, and each document's factor sums."""
    starts = np.flatnonzero(np.diff(doc, prepend=-1))
    factors = model["pairs"][feature] * value[:, None]
    sums = np.add.reduceat(factors, starts)
    linear = np.add.reduceat(model["single"][feature] * value, starts)
    return (model["bias"] + linear
            + 0.5 * ((sums ** 2).sum(1) - np.add.reduceat((factors ** 2).sum(1), starts))), sums


def fit(samples: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray) -> dict:
    """Fit the machine by AdaGrad on the logistic loss; samples are (feature, value) of each document."""
    random = np.random.default_rng(4)
    share = np.clip(labels.mean(), 0.01, 0.99)
    model = {"bias": np.log(share / (1 - share)), "single": np.zeros(FEATURES, np.float32),
             "pairs": random.normal(0, 0.02, (FEATURES, RANK)).astype(np.float32)}
    seen = {"single": np.full(FEATURES, 1e-3), "pairs": np.full((FEATURES, RANK), 1e-3)}
    for _ in range(EPOCHS):
        order = random.permutation(len(labels))
        for start in range(0, len(order), BATCH_DOCS):
            chosen = order[start:start + BATCH_DOCS]
            doc = np.repeat(np.arange(len(chosen)), [len(samples[k][0]) for k in chosen])
            feature, value = (np.concatenate([samples[k][part] for k in chosen]) for part in (0, 1))
            score, sums = raw_scores(model, doc, feature, value)
            error = (1 / (1 + np.exp(-score)) - labels[chosen])[doc] * value / np.sqrt(len(chosen))
            used, place = np.unique(feature, return_inverse=True)
            slopes = error[:, None] * (sums[doc] - model["pairs"][feature] * value[:, None])
            for name, slope in (("single", np.bincount(place, error)),
                                ("pairs", np.stack([np.bincount(place, own) for own in slopes.T], 1))):
                slope = slope + 1e-4 * model[name][used]
                seen[name][used] += slope ** 2
                model[name][used] -= (0.05 * slope / np.sqrt(seen[name][used])).astype(np.float32)
    return model


def _fit_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    samples, labels = [], []
    for batch in pieces(batches):
        doc, feature, value = features(batch.column("text"))
        cuts = np.flatnonzero(np.diff(doc)) + 1
        samples += zip(np.split(feature, cuts), np.split(value, cuts))
        labels.append(batch.column("quality").to_numpy())
    if samples:
        model = fit(samples, np.concatenate(labels).astype(np.float64))
        yield pa.RecordBatch.from_arrays([pa.array([float(model["bias"])]), pa.array([model["single"].tobytes()]),
                                          pa.array([model["pairs"].tobytes()])], ["bias", "single", "pairs"])


def train(docs: DataFrame, labels: DataFrame, training: Column) -> dict | None:
    """Fit on at most MAX_TRAINING_DOCS labelled documents, in one task of bounded size."""
    chosen = (labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("quality").cast("int").alias("quality"))
              .filter(training & F.col("quality").isin(0, 1)).groupBy("doc_id").agg(F.min("quality").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_TRAINING_DOCS))
    rows = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(chosen, "doc_id")
            .repartition(1).sortWithinPartitions("doc_id").select("text", "quality")
            .mapInArrow(_fit_all, "bias double, single binary, pairs binary").collect())
    return {"bias": rows[0].bias, "single": np.frombuffer(rows[0].single, np.float32),
            "pairs": np.frombuffer(rows[0].pairs, np.float32).reshape(-1, RANK)} if rows else None


def quality_scores(docs: DataFrame, labels: DataFrame, training: Column) -> DataFrame:
    """Score every document from 0 to 1; higher means that quality label 1 is likelier.

    ``docs`` needs doc_id and text, ``labels`` doc_id and quality (0 or 1);
    other columns are ignored. ``training`` tells from which doc_ids labels may
    be learned. Returns one row for each row of docs: doc_id, score and
    predicted (1 if the score is 0.3 or more).

    NULL and empty texts are scored by their statistics. Labels that are NULL
    are ignored; of several for one document the lowest holds. Without any
    label every score is 0.5. An empty table gives an empty result.
    """
    model = docs.sparkSession.sparkContext.broadcast(train(docs, labels, training))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            value = np.full(batch.num_rows, 0.5)
            if model.value:
                value = 1 / (1 + np.exp(-raw_scores(model.value, *features(batch.column("text")))[0].astype(np.float64)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(value), pa.array((value >= REJECT_BELOW).astype(np.int32))],
                ["doc_id", "score", "predicted"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        score, "doc_id long, score double, predicted int")


def without_low_quality(docs: DataFrame, labels: DataFrame, training: Column) -> DataFrame:
    """Drop the documents that score below 0.3; the others keep all their columns.

    Rules are those of :func:`quality_scores`. Rows are filtered where they
    are read, without a shuffle.
    """
    model = docs.sparkSession.sparkContext.broadcast(train(docs, labels, training))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            if model.value:
                score = raw_scores(model.value, *features(batch.column("text")))[0].astype(np.float64)
                batch = batch.filter(pa.array(1 / (1 + np.exp(-score)) >= REJECT_BELOW))
            yield batch

    return docs.mapInArrow(keep, docs.schema)
