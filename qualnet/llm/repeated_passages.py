"""Passages that repeat across documents, by MinHash banding of their paragraphs.

A repeated passage may start and end anywhere in a line, so line breaks do not
delimit it. The paragraphs compared here are therefore all windows of 40 words.
Neighbouring windows mostly share their MinHash: the few distinct (MinHash,
position) pairs of a document stand for all of its windows. Two bands of one
MinHash each are used, the tuning with the highest recall: a window at the
similarity threshold of 0.75 collides in one with probability 0.94.

Documents that collide twice at about the same offset are joined, and the
passage is verified by the edits between the two texts: 0.75 of its words must
be the same. (Jaccard similarity on shingles would lose a long passage with a
changed word every so often, since each change costs five shingles.) Each collision is resolved
towards the shortest document that has it, so groups grow with their size and
not with its square, and a passage always survives in one document.

That document may hold only a part of the passage, too short to count. Where
all MinHashes of 50 words occur elsewhere, and one of them in three places or
more, the 50 words are therefore also compared as a whole: documents that share them exactly always meet.

For edited passages, a MinHash stays open in a document if no passage shared with the MinHash's shortest document
covers it. Around open MinHashes, documents meet a second time by pairs of shingles that are 50 words or a little
more apart. A document that holds a shorter part of the passage cannot have both. The shingles of a pair are those of
least hash in their surroundings, so that both documents choose the same. An edited passage of less than about 65
words may have no pair whose surroundings lie inside it, and can still be missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from qualnet.llm.graph import connected_components
from qualnet.llm.near_duplicates import SHINGLE
from qualnet.llm.words import U64, find_words, mix, pieces, shingle_hashes
from qualnet.session import brief_shuffles, ensure_checkpoint_dir

PARAGRAPH = 40
MIN_WORDS = 50
MIN_SIMILARITY = 0.75
BANDS = 2
#: Words by which two collisions of one passage may differ in offset, and the longest edit inside a passage.
SLACK = 12
#: Words by which the offset may drift inside a passage of twice the least length.
DRIFT = 36
#: Places between the first and the last shingle of MIN_WORDS words.
SPAN = MIN_WORDS - SHINGLE
#: Matching shingles of two texts that are looked at together.
MAX_MATCHES = 1 << 21
#: Matching shingles up to which several pairs of texts are looked at together; each takes some 200 bytes meanwhile.
HELD_MATCHES = 1 << 18
#: Binary digits of the largest set of shared MinHashes that tasks hold (64 MB); a fuller set only lets more windows through.
MAX_BITS = 29


def _sliding_minimum(x: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each run of ``width`` values."""
    span = 1
    while 2 * span <= width:
        x = np.minimum(x[:-span], x[span:])
        span *= 2
    return np.minimum(x[:len(x) - (width - span)], x[width - span:]) if width > span else x


def _least_shingles(hashes: np.ndarray, owner: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each band, the places of the shingles that give a paragraph its MinHash, and these MinHashes."""
    width = PARAGRAPH - SHINGLE + 1
    window = np.flatnonzero(owner[:len(hashes) - width + 1] == owner[width - 1:])
    for band in range(BANDS):
        value = mix(hashes ^ U64(band + 1))
        least = _sliding_minimum(value, width)[window]
        new = np.ones(len(window), bool)
        new[1:] = (least[1:] != least[:-1]) | (np.diff(window) > 1)
        start, least = window[new], least[new]
        is_least = np.zeros(len(value), bool)
        for offset in range(width):
            is_least[start[value[start + offset] == least] + offset] = True
        row = np.flatnonzero(is_least)
        # A streak of the same words, as in a repeated line, counts once.
        row = row[np.concatenate([[True], (value[row][1:] != value[row][:-1]) | (np.diff(owner[row]) > 0)])[:len(row)]]
        yield row, value[row]


def _paragraph_hashes(batches: Iterator[pa.RecordBatch], shared: np.ndarray | None = None) -> Iterator[pa.RecordBatch]:
    """The distinct MinHashes of each document's paragraphs, with their word positions; of those in ``shared`` only, if given."""
    width = PARAGRAPH - SHINGLE + 1
    for batch in pieces(batches):
        hashes, first = shingle_hashes(words := find_words(batch.column("text")), SHINGLE)
        if len(hashes) < width:
            continue
        owner = np.repeat(np.arange(batch.num_rows), np.diff(first))
        for row, value in _least_shingles(hashes, owner):
            if shared is not None:
                often = _in_bitmap(value, shared) == 1
                row, value = row[often], value[often]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(owner[row])),
                 pa.array(np.diff(words.first)[owner[row]].astype(np.int32)), pa.array((row - first[owner[row]]).astype(np.int32)),
                 pa.array(value.view(np.int64))], ["doc_id", "doc_words", "at", "hash"])


def _bitmap(shared: DataFrame) -> np.ndarray:
    """The column hash as a set of bits, one for all hashes that end alike; of bounded size."""
    bits = min(MAX_BITS, max(16, shared.count().bit_length() + 4))
    part_bits = bits - 8

    def packed(table: pa.Table) -> pa.Table:
        place = table.column("place").to_numpy()
        own = np.zeros(1 << part_bits, np.uint8)
        own[place & ((1 << part_bits) - 1)] = 1
        return pa.table({"part": [int(place[0]) >> part_bits], "bits": [np.packbits(own, bitorder="little").tobytes()]})

    parts = (shared.select(F.expr(f"hash & {(1 << bits) - 1}").alias("place")).distinct()
             .groupBy(F.shiftright("place", part_bits)).applyInArrow(packed, "part long, bits binary"))
    found = np.zeros((256, 1 << part_bits - 3), np.uint8)
    for row in parts.collect():
        found[row.part] = np.frombuffer(row.bits, np.uint8)
    return found.ravel()


def _in_bitmap(hashes: np.ndarray, found: np.ndarray) -> np.ndarray:
    return found[(hashes >> U64(3)) & U64(len(found) - 1)] >> (hashes & U64(7)).astype(np.uint8) & 1


def _whole_passages(batches: Iterator[pa.RecordBatch], shared: np.ndarray, crowded: np.ndarray,
                    repeated: np.ndarray | None = None) -> Iterator[pa.RecordBatch]:
    """A hash for every run of MIN_WORDS words whose paragraphs all have MinHashes in ``shared``, and one in ``crowded``.

    Of these hashes only those in ``repeated``, if given.
    """
    width = PARAGRAPH - SHINGLE + 1
    span = MIN_WORDS - SHINGLE + 1
    for batch in pieces(batches):
        hashes, first = shingle_hashes(words := find_words(batch.column("text")), SHINGLE)
        if len(hashes) < span:
            continue
        owner = np.repeat(np.arange(batch.num_rows), np.diff(first))
        may = owner[:len(hashes) - span + 1] == owner[span - 1:]
        contested = np.zeros(len(may), bool)
        for band in range(BANDS):
            least = _sliding_minimum(mix(hashes ^ U64(band + 1)), width)
            may &= _sliding_minimum(_in_bitmap(least, shared), MIN_WORDS - PARAGRAPH + 1) == 1
            contested |= _sliding_minimum(1 - _in_bitmap(least, crowded), MIN_WORDS - PARAGRAPH + 1) == 0
        at = np.flatnonzero(may & contested)
        name = np.zeros(len(at), U64)
        for offset in range(0, span, SHINGLE):
            name = mix(name + hashes[at + offset])
        if repeated is not None:
            often = _in_bitmap(name, repeated) == 1
            at, name = at[often], name[often]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id").take(pa.array(owner[at])), pa.array(np.diff(words.first)[owner[at]].astype(np.int32)),
             pa.array(name.view(np.int64))], ["doc_id", "doc_words", "hash"])


def _chosen(batch: pa.RecordBatch, wanted: np.ndarray) -> pa.RecordBatch:
    """The rows whose doc_id is in ``wanted``, and perhaps some others."""
    return batch.filter(pa.array(_in_bitmap(batch.column("doc_id").to_numpy().view(U64), wanted) == 1))


def _distant_shingles(batches: Iterator[pa.RecordBatch], wanted: np.ndarray, still_open: np.ndarray,
                      repeated: np.ndarray | None = None) -> Iterator[pa.RecordBatch]:
    """A hash for pairs of shingles around open MinHashes that only MIN_WORDS words or more can have.

    Of these hashes only those in ``repeated``, if given.
    """
    reach = SPAN + SLACK
    for batch in pieces(_chosen(batch, wanted) for batch in batches):
        hashes, first = shingle_hashes(words := find_words(batch.column("text")), SHINGLE)
        if len(hashes) <= reach:
            continue
        owner = np.repeat(np.arange(batch.num_rows), np.diff(first))
        ids = batch.column("doc_id").to_numpy().view(U64)
        edges = np.zeros(len(hashes) + 1, np.int64)
        for row, value in _least_shingles(hashes, owner):
            row = row[_in_bitmap(value ^ ids[owner[row]], still_open) == 1]
            np.add.at(edges, np.maximum(row - reach, first[owner[row]]), 1)
            np.add.at(edges, np.minimum(row + reach + 1, first[owner[row] + 1]), -1)
        value = mix(hashes)
        # Of each run of SHINGLE + 1 places, the one with the least value begins a pair.
        least = _sliding_minimum(value, SHINGLE + 1)
        begins = np.zeros(len(value), bool)
        for offset in range(SHINGLE + 1):
            begins[offset:offset + len(least)] |= value[offset:offset + len(least)] == least
        near = np.cumsum(edges[:-1]) > 0
        at = np.flatnonzero((begins & near)[:-reach] & (owner[:-reach] == owner[reach:]))
        name = mix(hashes[at] + _sliding_minimum(value[SPAN:], SLACK + 1)[at])
        if repeated is not None:
            often = _in_bitmap(name, repeated) == 1
            at, name = at[often], name[often]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id").take(pa.array(owner[at])), pa.array(np.diff(words.first)[owner[at]].astype(np.int32)),
             pa.array(name.view(np.int64))], ["doc_id", "doc_words", "hash"])


def _packed_texts(batches: Iterator[pa.RecordBatch], wanted: np.ndarray | None = None) -> Iterator[pa.RecordBatch]:
    """Texts compressed, each by itself: they take less than half the room on their way to each other.

    Only those of the documents in ``wanted``, if given.
    """
    for batch in pieces(batches if wanted is None else (_chosen(batch, wanted) for batch in batches)):
        packed = [None if text is None else zstandard.compress(text.encode(), 3) for text in batch.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(packed, pa.binary())], ["doc_id", "text"])


def _unpacked_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, 256):
            part = batch.slice(start, 256)
            for name in ("text", "source_text"):
                texts = [zstandard.decompress(text).decode() for text in part.column(name).to_pylist()]
                part = part.set_column(part.schema.get_field_index(name), name, pa.array(texts, pa.large_string()))
            yield part


def _verified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The passages that each document shares with its source."""
    for batch in batches:
        if not batch.num_rows:
            continue
        # Copies of a text share the same passages with a source, so equal pairs of texts are compared once.
        text, source = (batch.column(name).dictionary_encode().indices.to_numpy().astype(np.int64) for name in ("text", "source_text"))
        one, pair = np.unique(text * batch.num_rows + source, return_index=True, return_inverse=True)[1:]
        rows = np.argsort(pair, kind="stable")
        begins = np.searchsorted(pair[rows], np.arange(len(one) + 1))
        done = 0
        for part in pieces(pieces(_unpacked_texts(iter([batch.take(pa.array(one))]))), "source_text"):
            words = find_words(part.column("text"))
            k, start, stop = _all_shared_runs(*shingle_hashes(words, SHINGLE),
                                              *shingle_hashes(find_words(part.column("source_text")), SHINGLE))
            if len(k):
                base = words.offsets[k]
                spans = [start, stop - start, words.begin[words.first[k] + start] - base, words.end[words.first[k] + stop - 1] - base]
                # As Spark's xxhash64 of the text.
                names = {row: xxhash.xxh64_intdigest(part.column("text")[row].as_py(), 42) for row in set(k.tolist())}
                text_hash = np.array([names[row] for row in k.tolist()], U64).view(np.int64)
                first, copies = begins[done + k], np.diff(begins)[done + k]
                row = pa.array(rows[_ranges(first, copies)])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(row), pa.array(np.repeat(text_hash, copies)), batch.column("source_id").take(row),
                     *(pa.array(np.repeat(span, copies)) for span in spans)],
                    ["doc_id", "text_hash", "source_id", "first_word", "n_words", "begin", "end"])
            done += part.num_rows


def _ranges(first: np.ndarray, n: np.ndarray) -> np.ndarray:
    """The numbers from each ``first`` on, ``n`` of them."""
    return np.arange(n.sum()) + np.repeat(first - np.cumsum(n) + n, n)


def _all_shared_runs(own: np.ndarray, first: np.ndarray, theirs: np.ndarray,
                     their_first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """What ``_shared_runs`` finds for each pair of texts, as (pair, start, stop), with most pairs looked at together."""
    n_pairs = len(first) - 1
    size, their_size = np.diff(first), np.diff(their_first)
    pair = np.repeat(np.arange(n_pairs), size)
    # The number of the pair stands in front of the hash, so that only texts of one pair match.
    bits = U64(n_pairs.bit_length())
    name = pair.astype(U64) << U64(64) - bits | own >> bits
    their_name = np.repeat(np.arange(n_pairs), their_size).astype(U64) << U64(64) - bits | theirs >> bits
    order = np.argsort(their_name, kind="stable")
    their_name = their_name[order]
    low = np.searchsorted(their_name, name)
    n_matches = np.searchsorted(their_name, name, "right") - low
    until = np.concatenate([[0], np.cumsum(n_matches)])[first]
    # Texts lie apart in the common numbering, and so do the offsets of each pair, by whole bands.
    text_at = first[:-1] + SHINGLE * np.arange(n_pairs)
    room, their_room = -(-size // DRIFT), -(-their_size // DRIFT)
    apart = DRIFT * (np.cumsum(room + their_room + 3) - their_room)
    found, done = [], 0
    while done < n_pairs:
        stop = max(done + 1, int(np.searchsorted(until, until[done] + min(HELD_MATCHES, MAX_MATCHES), "right")) - 1)
        if until[stop] - until[done] > MAX_MATCHES:
            runs = _shared_runs(own[first[done]:first[stop]], theirs[their_first[done]:their_first[stop]])
            found += [(start + text_at[done], end + text_at[done]) for start, end in runs]
        else:
            n = n_matches[first[done]:first[stop]]
            at = np.repeat(np.arange(first[done], first[stop]), n)
            there = order[_ranges(low[first[done]:first[stop]], n)]
            which = pair[at]
            offset = there - their_first[which] - (at - first[which])
            at = at + SHINGLE * which
            found += _merged(_aligned_runs(at, at + offset + apart[which]))
        done = stop
    start, end = np.array(found, np.int64).reshape(-1, 2).T
    which = np.searchsorted(text_at, start, "right") - 1
    return which, start - text_at[which], end - text_at[which]


def _shared_runs(own: np.ndarray, theirs: np.ndarray) -> list[tuple[int, int]]:
    """Word ranges of ``own`` that repeat a place in ``theirs``: long enough and similar enough.

    Every place where a shingle occurs in ``theirs`` is tried. If these are many,
    the offsets between the texts are searched in ranges, the fullest first, and
    what lies deep inside a passage already found is not searched again.
    """
    order = np.argsort(theirs, kind="stable")
    values, starts = np.unique(theirs[order], return_index=True)
    if not len(values):
        return []
    value = np.minimum(np.searchsorted(values, own), len(values) - 1)
    at = np.flatnonzero(values[value] == own)
    # Places in theirs as one sorted list of (value, place).
    width = len(theirs) + 1
    places = np.repeat(np.arange(len(values)), np.diff(np.append(starts, len(theirs)))) * width + order

    def until(at: np.ndarray, offset: int) -> np.ndarray:
        return np.searchsorted(places, value[at] * width + np.clip(at + offset, 0, len(theirs)))

    def matches(at: np.ndarray, low: int, high: int) -> tuple[np.ndarray, np.ndarray]:
        first = until(at, low)
        n = until(at, high) - first
        return np.repeat(at, n), order[_ranges(first, n)]

    searched = [(-len(own), len(theirs))]
    runs: list[tuple[int, int]] = []
    while searched and len(at):
        low, high = searched.pop()
        if many := (until(at, high) - until(at, low)).sum() > MAX_MATCHES:
            # Texts that repeat themselves match at many offsets, and one of these may cover them.
            some, there = matches(at[np.linspace(0, len(at) - 1, 8).astype(np.int64)], low, high)
            offsets, often = np.unique(there - some, return_counts=True)
            best = int(offsets[often.argmax()])
            found = _aligned_runs(*matches(at, best, best + 1))
        else:
            found = _aligned_runs(*matches(at, low, high))
        runs += found
        left = _still_open(at, found) if many or searched else at
        if many and len(left) < len(at):
            searched.append((low, high))
        elif many and high - low > 4 * DRIFT:
            middle = (low + high) // 2
            # Halves overlap, so that no passage falls between them.
            halves = [(low, middle + DRIFT), (middle, high)]
            searched += sorted(halves, key=lambda half: (until(at, half[1]) - until(at, half[0])).sum())
        elif many:
            for part in range(0, len(at), step := MAX_MATCHES // (4 * DRIFT)):
                runs += _aligned_runs(*matches(at[part:part + step + 4 * MIN_WORDS], low, high))
        at = left
    return _merged(runs)


def _merged(runs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The runs in order, those that overlap as one."""
    merged: list[tuple[int, int]] = []
    for start, stop in sorted(runs):
        if merged and start < merged[-1][1]:
            merged[-1] = merged[-1][0], max(stop, merged[-1][1])
        else:
            merged.append((start, stop))
    return merged


def _still_open(at: np.ndarray, found: list[tuple[int, int]]) -> np.ndarray:
    """The places that no found passage covers, and those near them."""
    covered = np.zeros(int(at[-1]) + SHINGLE + 1, bool)
    for start, stop in found:
        covered[start:stop - SHINGLE + 1] = True
    uncovered = at[~covered[at]]
    if not len(uncovered):
        return uncovered
    after = np.searchsorted(uncovered, at)
    near = np.minimum(np.abs(uncovered[np.minimum(after, len(uncovered) - 1)] - at), np.abs(at - uncovered[np.maximum(after - 1, 0)]))
    return at[near <= 2 * MIN_WORDS]


def _aligned_runs(at: np.ndarray, their_at: np.ndarray) -> list[tuple[int, int]]:
    """Passages among matching shingles, given by their places in both texts."""
    if not len(at):
        return []
    offset = their_at - at
    # Each offset is in two overlapping bands; a passage whose offset drifts by up to DRIFT lies in one of them.
    band = offset // DRIFT
    band -= band.min() - 1
    size = np.bincount(band, minlength=band.max() + 2)
    # A band with too few matches for a passage is left out.
    full = np.append(size[:-1] + size[1:], 0) > -(-SPAN // SLACK)
    upper, lower = full[band], full[band - 1]
    low = int(offset.min())
    often = np.bincount(offset[upper | lower] - low, minlength=int(offset.max()) - low + 1)
    band = np.concatenate([band[upper], band[lower] - 1])
    at, offset = np.concatenate([at[upper], at[lower]]), np.concatenate([offset[upper], offset[lower]])
    if not len(at):
        return []
    often = often[offset - low]
    sizes = int(band.max()) + 1, int(at.max()) + 1, int(often.max()) + 1
    if sizes[0] * sizes[1] * sizes[2] < 1 << 62:
        # One number to sort by is faster than three.
        order = np.argsort((band * sizes[1] + at) * sizes[2] - often, kind="stable")
    else:
        order = np.lexsort((-often, at, band))
    band, at, offset = band[order], at[order], offset[order]
    # Of several places in a band, the one on the most frequent offset counts.
    one = np.concatenate([[True], (np.diff(at) != 0) | (np.diff(band) != 0)])
    band, at, offset = band[one], at[one], offset[one]
    new = np.flatnonzero((np.diff(band) != 0) | (np.diff(at) > SLACK) | (np.abs(np.diff(offset)) > SLACK)) + 1
    begins, ends = np.append(0, new), np.append(new, len(at))
    long = np.flatnonzero(at[ends - 1] + SHINGLE - at[begins] >= MIN_WORDS)
    # Most runs are in both of their bands alike, and are looked at once.
    spans = {(at[begin:end].tobytes(), offset[begin:end].tobytes()): (begin, end)
             for begin, end in zip(begins[long].tolist(), ends[long].tolist())}
    return list({part for begin, end in spans.values() for part in _similar_parts(at[begin:end], offset[begin:end])})


def _similar_parts(at: np.ndarray, offset: np.ndarray) -> list[tuple[int, int]]:
    """The longest parts of a run that are similar enough: all of it, if it is."""
    cut = np.flatnonzero((at[1:] - at[:-1] > 1) | (offset[1:] != offset[:-1]))
    if not len(cut):
        return [(int(at[0]), int(at[-1]) + SHINGLE)]
    begin, end = np.append(0, cut + 1), np.append(cut, len(at) - 1)
    start, stop = at[begin], at[end] + SHINGLE
    their_start, their_stop = start + offset[begin], stop + offset[end]
    # Words between matching shingles are edits.
    edited = np.append(0, np.cumsum(np.maximum(start[1:] - stop[:-1], 0)))
    parts, reached = [], 0
    for k in range(len(start)):
        n_words = stop[k:] - start[k]
        same = n_words - (edited[k:] - edited[k])
        length = np.maximum(n_words, their_stop[k:] - their_start[k])
        good = np.flatnonzero((n_words >= MIN_WORDS) & (same >= MIN_SIMILARITY * length))
        if len(good) and stop[k + good[-1]] > reached:
            reached = stop[k + good[-1]]
            parts.append((int(start[k]), int(reached)))
        if reached == stop[-1]:
            break
    return parts


def _shortest(marks: DataFrame, source: Column) -> DataFrame:
    """The shortest document of each hash that several have.

    Written first, so that both sides of a join with it are plain shuffles, which Spark can split at a hot passage.
    """
    return (marks.groupBy("hash").agg(F.min(source).alias("source"), F.max("doc_id").alias("last"), F.min("doc_id").alias("least"),
                 F.count("*").alias("n"))
            .filter("last > least").select("hash", "source", "n").checkpoint())


def _compared(docs: DataFrame, pairs: DataFrame, wanted: Broadcast | None = None) -> DataFrame:
    """The passages of each pair of documents; ``wanted`` has the ids of all that are in pairs, if these are few."""
    # Both sides read the same columns, so that Spark shuffles the texts once.
    texts = docs.mapInArrow(lambda batches: _packed_texts(batches, wanted and wanted.value), "doc_id long, text binary")
    sides = (pairs.alias("pair").join(texts.alias("own"), F.expr("pair.doc_id = own.doc_id"))
             .join(texts.alias("theirs"), F.expr("source_id = theirs.doc_id")).filter("own.text IS NOT NULL AND theirs.text IS NOT NULL"))
    return (sides.select("pair.doc_id", "source_id", "own.text", F.col("theirs.text").alias("source_text"))
            .mapInArrow(_verified, "doc_id long, text_hash long, source_id long, first_word long, n_words long, "
                                   "begin long, end long").distinct().checkpoint())


def _second_pairs(docs: DataFrame, met: DataFrame, pairs: DataFrame, passages: DataFrame) -> DataFrame:
    """Further documents to compare, where those that met at a MinHash share no passage around it."""
    context = docs.sparkSession.sparkContext
    covered = (F.expr("met.doc_id = passage.doc_id AND met.source_id = passage.source_id")
               & F.expr("met.at >= passage.first_word AND met.at < passage.first_word + passage.n_words"))
    # Two documents that have a MinHash to themselves have met.
    left = (met.filter("n > 2").alias("met").join(passages.alias("passage"), covered, "left_anti")
            .select("doc_id", "source_id", "hash").checkpoint())
    # A MinHash is open in a document, so both are in the name. It is open in its shortest document, too.
    ends = left.select(F.explode(F.array("doc_id", "source_id")).alias("doc_id"), "hash").distinct()
    still_open = context.broadcast((_bitmap(ends.select(F.col("doc_id").alias("hash")).distinct()),
                                    _bitmap(ends.select(F.col("hash").bitwiseXOR(F.col("doc_id")).alias("hash")))))
    found = "doc_id long, doc_words int, hash long"
    sources = _shortest(docs.mapInArrow(lambda batches: _distant_shingles(batches, *still_open.value), found),
                        F.struct("doc_words", "doc_id"))
    repeated = context.broadcast(_bitmap(sources))
    names = docs.mapInArrow(lambda batches: _distant_shingles(batches, *still_open.value, repeated.value), found)
    return (names.join(sources, "hash").filter("doc_id != source.doc_id")
            .select("doc_id", F.col("source.doc_id").alias("source_id")).distinct()
            .join(pairs, ["doc_id", "source_id"], "left_anti").checkpoint())


def _all_passages(docs: DataFrame) -> DataFrame:
    """The passages of all documents that meet, written to the checkpoint folder."""
    # Hashes are found twice rather than stored, the second time only those that several documents have.
    found = "doc_id long, doc_words int, at int, hash long"
    sources = _shortest(docs.mapInArrow(_paragraph_hashes, found), F.struct("doc_words", "doc_id", "at"))
    # Two documents that have a MinHash to themselves meet anyway.
    context = docs.sparkSession.sparkContext
    known = context.broadcast((_bitmap(sources), _bitmap(sources.filter("n > 2"))))
    marks = docs.mapInArrow(lambda batches: _paragraph_hashes(batches, known.value[0]), found)
    offset = F.col("at") - F.col("source.at")
    met = (marks.join(sources, "hash").filter("doc_id != source.doc_id")
           .select("doc_id", F.col("source.doc_id").alias("source_id"), "hash", "at", "n", offset.alias("offset")).checkpoint())
    similar = (met.groupBy("doc_id", "source_id")
               .agg(F.count("*").alias("n"), (F.max("offset") - F.min("offset")).alias("spread"))
               .filter((F.col("n") > 2) | (F.col("n") == 2) & (F.col("spread") <= SLACK))
               .select("doc_id", "source_id"))
    found = "doc_id long, doc_words int, hash long"
    whole_sources = _shortest(docs.mapInArrow(lambda batches: _whole_passages(batches, *known.value), found),
                              F.struct("doc_words", "doc_id"))
    repeated = context.broadcast(_bitmap(whole_sources))
    whole = docs.mapInArrow(lambda batches: _whole_passages(batches, *known.value, repeated.value), found)
    equal = (whole.join(whole_sources, "hash").filter("doc_id != source.doc_id")
             .select("doc_id", F.col("source.doc_id").alias("source_id")))
    pairs = similar.union(equal).distinct().checkpoint()
    passages = _compared(docs, pairs)
    second = _second_pairs(docs, met, pairs, passages)
    wanted = context.broadcast(_bitmap(second.select(F.explode(F.array("doc_id", "source_id")).alias("hash")).distinct()))
    return passages.union(_compared(docs, second, wanted)).checkpoint()


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Find passages of 50 words or more that occur in a shorter document, or in an equal one with a smaller id.

    ``docs`` needs doc_id and text; other columns are ignored. Returns one row
    for each passage that can go: doc_id, source_id (a document that keeps the
    passage), component_id (smallest doc_id of all documents linked by
    passages), first_word and n_words, and the UTF-8 byte range begin to end in
    the text whose xxhash64 is text_hash.

    Documents that repeat nothing do not appear, and neither do NULL, empty or
    short texts and rows without a doc_id. Repeats inside one document stay, and
    a single word said over and over is not looked for as a passage.
    Rows with the same doc_id count as one document; if their texts differ, each
    has its own passages. An empty table gives an empty result.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").filter("doc_id IS NOT NULL")
    with brief_shuffles(docs.sparkSession):
        passages = _all_passages(docs)
    groups = connected_components(passages, "doc_id", "source_id")
    return (passages.join(groups, passages.doc_id == groups.node)
            .select("doc_id", "source_id", F.col("component").alias("component_id"),
                    "first_word", "n_words", "begin", "end", "text_hash"))


def _without(text: Column, spans: Column) -> Column:
    """The text without the given UTF-8 byte ranges, which are sorted and may overlap; trimmed."""
    data = text.cast("binary")

    def keep(seen: Column, until: Column) -> Column:
        return F.concat(seen["kept"], F.substr(data, seen["at"] + 1, F.greatest(F.lit(0), until - seen["at"])))

    kept = F.aggregate(
        spans, F.struct(F.lit(0).alias("at"), F.lit(b"").alias("kept")),
        lambda seen, span: F.struct(F.greatest(seen["at"], span["end"]).alias("at"), keep(seen, span["begin"]).alias("kept")),
        lambda seen: keep(seen, F.octet_length(data)))
    return F.btrim(kept.cast("string"), F.lit(" \t\n\v\f\r"))


def without_repeated_passages(docs: DataFrame) -> DataFrame:
    """Remove repeated passages from the texts; documents with nothing left go.

    Keeps all columns of ``docs``, and sets n_chars, where there is one, to the
    new length of changed texts. Documents without repeats stay as they are,
    also if NULL or empty.
    """
    span = F.struct(F.col("begin").cast("int").alias("begin"), F.col("end").cast("int").alias("end"))
    cuts = (repeated_passages(docs).groupBy(F.col("doc_id").alias("_cut_id"), F.col("text_hash").alias("_cut_hash"))
            .agg(F.array_sort(F.collect_set(span)).alias("_cut_spans")))
    joined = docs.join(cuts, (docs.doc_id == cuts._cut_id) & (F.xxhash64(docs.text) == cuts._cut_hash), "left")
    changed = F.col("_cut_id").isNotNull()
    joined = joined.withColumn("_cut_text", F.when(changed, _without(docs.text, F.col("_cut_spans"))))
    new = {"text": F.when(changed, F.col("_cut_text")).otherwise(docs.text)}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.when(changed, F.length("_cut_text")).otherwise(docs.n_chars).cast(docs.schema["n_chars"].dataType)
    return joined.filter(~changed | (F.col("_cut_text") != "")).select([new.get(c, docs[c]).alias(c) for c in docs.columns])
