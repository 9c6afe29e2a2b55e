"""Language identification by inferring each document's mixture of languages.

Byte trigrams are counted for each known language. A document is cut into
phrases of a few words; expectation-maximisation then estimates which share of
them each language wrote. Sets of one, two and three languages are compared by
their likelihood less a penalty for every further language (the Bayesian
information criterion), so noise does not add languages to a document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from qualnet.llm.words import find_words, pieces, raw_bytes

BUCKETS = 1 << 16
PHRASE_WORDS = 8
#: Sets of up to so many languages are always tried, larger ones as long as they fit better.
TRIED_SET = 3
ROUNDS = 12
#: The model takes 256 KB a language on the driver and in each task.
MAX_LANGUAGES = 200
UNKNOWN = "und"

#: Letters keep their byte, A-Z lower-cased; everything else in ASCII is one blank.
_letter = np.zeros(256, np.uint32)
_letter[97:123] = _letter[65:91] = np.arange(97, 123)
_letter[128:] = np.arange(128, 256)


def _trigrams(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A bucket for the trigram that ends at each byte; before each text are blanks."""
    code = np.zeros(len(data) + 2, np.uint32)
    code[2:] = _letter[data]
    before, second = code[1:-1].copy(), code[:-2].copy()
    starts = offsets[:-1][np.diff(offsets) > 0]
    before[starts] = second[starts] = 0
    second[np.minimum(starts + 1, len(data) - 1)] = 0
    return (((code[2:] * np.uint32(0x9E3779B1)) ^ (before * np.uint32(0x85EBCA77)) ^ (second * np.uint32(0xC2B2AE3D)))
            * np.uint32(0x27D4EB2F)) >> np.uint32(16)


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seen: dict[str, np.ndarray] = {}
    for batch in pieces(batches):
        data, offsets = raw_bytes(batch.column("text"))
        buckets = _trigrams(data, offsets)
        languages = batch.column("lang").to_numpy(zero_copy_only=False)
        for language in set(languages):
            own = np.repeat(languages == language, np.diff(offsets))
            seen[language] = seen.get(language, 0) + np.bincount(buckets[own], minlength=BUCKETS)
    for language, count in seen.items():
        used = np.flatnonzero(count)
        yield pa.RecordBatch.from_arrays([pa.array([language] * len(used), pa.string()), pa.array(used), pa.array(count[used])],
                                         ["lang", "bucket", "n"])


def train(docs: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages in alphabetical order and the log-probability of each trigram bucket in them."""
    counts = (docs.filter("lang IS NOT NULL AND text IS NOT NULL").select("text", "lang")
              .mapInArrow(_counts, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
              .groupBy("lang").agg(F.collect_list(F.struct("bucket", "n")).alias("counts")).limit(MAX_LANGUAGES + 1))
    rows = sorted(counts.toLocalIterator(), key=lambda row: row.lang)
    if len(rows) > MAX_LANGUAGES:
        raise ValueError(f"more than {MAX_LANGUAGES} languages to learn")
    table = np.full((len(rows), BUCKETS), 0.5)
    for own, row in zip(table, rows):
        used = np.array(row.counts, np.int64)
        own[used[:, 0]] += used[:, 1]
    return [row.lang for row in rows], np.log(table / table.sum(1, keepdims=True)).astype(np.float32)


def _expect(likely: np.ndarray, n: np.ndarray, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Shares of the allowed languages by expectation-maximisation, and the log-likelihood; text i has n[i] phrases."""
    owner, starts = np.repeat(np.arange(len(n)), n), np.cumsum(n) - n
    share = allowed / allowed.sum(1, keepdims=True)
    for _ in range(ROUNDS):
        part = share[owner] * likely + 1e-300 * allowed[owner]
        share = np.add.reduceat(part / part.sum(1, keepdims=True), starts) / n[:, None]
    total = (share[owner] * likely).sum(1)
    return share, np.add.reduceat(np.log(np.maximum(total, 1e-300)), starts)


def mixture(fit: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's shares of the languages, and how sure the leading language is.

    ``fit`` has the log-likelihood of each phrase under each language, and text
    i has the phrases first[i] to first[i + 1], one at least.
    """
    n, starts = np.diff(first), first[:-1]
    likely = np.exp(fit - fit.max(1, keepdims=True))
    order = np.argsort(-_expect(likely, n, np.ones((len(n), fit.shape[1])))[0], axis=1, kind="stable")
    alone = np.add.reduceat(fit.astype(np.float64), starts)
    # The language that fits best alone comes first, in exchange for the one that led the mixture.
    lead = alone.argmax(1)[:, None]
    order = np.where(order == lead, order[:, :1], order)
    order[:, :1] = lead
    best, share = np.full(len(n), -np.inf), np.zeros((len(n), fit.shape[1]))
    rest = np.arange(len(n))
    for size in range(1, fit.shape[1] + 1):
        allowed = np.zeros((len(rest), fit.shape[1]))
        np.put_along_axis(allowed, order[rest, :size], 1.0, 1)
        found, value = _expect(likely[np.repeat(np.isin(np.arange(len(n)), rest), n)], n[rest], allowed)
        value -= 0.5 * (size - 1) * np.log(n[rest] + 1) + 3 * (size - 1)
        better = value > best[rest]
        share[rest[better]], best[rest[better]] = found[better], value[better]
        if size >= TRIED_SET:
            rest = rest[better]
        if not len(rest):
            break
    sure = 1 / np.exp(np.maximum(alone - alone.max(1, keepdims=True), -700)).sum(1)
    return share, sure


def identify(docs: DataFrame, training: Column) -> DataFrame:
    """Predict the language of every document.

    ``docs`` needs doc_id, text and lang. ``training`` tells from which rows
    lang may be learned; it is no input of a prediction. Returns one row for
    each row of docs: doc_id, lang_pred, score (share of the text in that
    language times the certainty, 0 to 1) and languages (shares by language).

    A text that is NULL or has no letters is ``und`` with score 0, and so is
    every text if there is nothing to learn from. Ties go to the language first
    in the alphabet. An empty table gives an empty result.
    """
    names, table = train(docs.filter(training))
    model = docs.sparkSession.sparkContext.broadcast((names, table))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, table = model.value
        for batch in pieces(batches):
            words = find_words(batch.column("text"))
            readable = batch.column("readable").to_numpy(zero_copy_only=False) & bool(names)
            text = np.flatnonzero(readable)
            predicted, score = np.full(batch.num_rows, UNKNOWN, object), np.zeros(batch.num_rows)
            shares: list = [[] for _ in range(batch.num_rows)]
            if len(text):
                count = -(-np.diff(words.first)[text] // PHRASE_WORDS)
                first = np.concatenate([[0], np.cumsum(count)])
                phrase = np.arange(first[-1]) - np.repeat(first[:-1], count)
                at = words.begin[np.repeat(words.first[:-1][text], count) + phrase * PHRASE_WORDS]
                # A phrase reaches to the next one's start, or to the end of its text: bytes outside are left out.
                begin = words.offsets[1:].copy()
                begin[text] = words.begin[words.first[:-1][text]]
                inside = np.arange(len(words.data)) >= np.repeat(begin, np.diff(words.offsets))
                buckets, at = _trigrams(words.data, words.offsets)[inside], (np.cumsum(inside) - 1)[at]
                fit = np.stack([np.add.reduceat(own[buckets], at) for own in table], 1)
                share, sure = mixture(fit, first)
                lead = share.argmax(1)
                predicted[text] = np.array(names, object)[lead]
                score[text] = np.clip(share[np.arange(len(text)), lead] * sure, 0, 1)
                for row, own in zip(text, share):
                    shares[row] = [(names[k], float(own[k])) for k in np.flatnonzero(own > 0.005)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(predicted, pa.string()), pa.array(score),
                 pa.array(shares, pa.map_(pa.string(), pa.float64()))], ["doc_id", "lang_pred", "score", "languages"])

    readable = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("readable")
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", readable).mapInArrow(
        predict, "doc_id long, lang_pred string, score double, languages map<string,double>")
