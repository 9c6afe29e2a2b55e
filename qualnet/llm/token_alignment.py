"""Alignment of two tokenizers over a corpus, with counts of the token pairs that they put side by side.

Both tokenizers cut the same bytes. Where a token of each ends at the same byte, the
two are linked, and such places cut a text into its smallest common groups. How often a
pair is linked is counted over the whole corpus, which takes more room than a task has:

1. Each few megabytes of text give one run: its pair-and-document records, sorted by the
   second tokenizer's id and compressed, and its pairs dealt by the low bits of that id.
2. For each part, a heap merges the runs' pairs. All counts of one id of the second tokenizer
   come together, so its highest count is known there, and the totals go back to each run.
3. Each run adds up its documents' totals.

Only the pairs of a run travel, never its documents, so a token found in every text costs no
more than one entry a run. Above a number of runs, they are merged in a tree, and the
totals handed down it again.
"""

from __future__ import annotations

import functools
import heapq
import json
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from qualnet.llm.words import pieces
from qualnet.session import ensure_checkpoint_dir

#: Bytes of text in a run, and in one call of a tokenizer, whose own results take far more room.
RUN_BYTES, CALL_BYTES = 1 << 22, 1 << 18
#: How byte-level tokenizers split a text into words: a word may have the space before it.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Low bits of an id that deal the pairs of a run into parts.
PART_BITS = 8
#: Runs of a part that one task merges at once.
FAN_IN = 4096

RUNS = ("docs array<struct<doc_id:long,n_a:long,n_b:long,n_groups:long,groups:string>>, "
        "segments array<struct<part:long,pairs:binary>>, records binary")
_numbers = [(name, pa.int64()) for name in ("doc_id", "n_a", "n_b", "n_groups")]
_run_schema = pa.schema([("docs", pa.list_(pa.struct([*_numbers, ("groups", pa.string())]))),
                         ("segments", pa.list_(pa.struct([("part", pa.int64()), ("pairs", pa.binary())]))), ("records", pa.binary())])


def _packed(*columns: np.ndarray) -> bytes:
    """Columns of whole numbers, compressed byte by byte: high bytes are mostly alike."""
    values = np.stack(columns).astype("<i8")
    return zstandard.compress(np.ascontiguousarray(values.view(np.uint8).reshape(len(columns), -1, 8).transpose(0, 2, 1)).tobytes(), 1)


def _unpacked(data: bytes, n_columns: int) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(n_columns, 8, -1)
    return np.ascontiguousarray(planes.transpose(0, 2, 1)).view("<i8")[:, :, 0]


def _byte_letters() -> dict[str, int]:
    """The letters that byte-level tokenizers write for bytes: printable Latin-1 as it is, the rest from U+0100 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = sorted(set(range(256)) - set(plain))
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


class Tokenizers:
    """A byte-level BPE tokenizer (A) and a SentencePiece model (B), with the bytes of each token."""

    def __init__(self, byte_spec: str, piece_model: bytes):
        self.b = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        letter = _byte_letters()
        model = json.loads(byte_spec)["model"]
        vocabulary = model["vocab"]
        self.a_bytes = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            self.a_bytes[i] = bytes(letter[c] for c in token)
        pairs = (pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"])
        merged = [vocabulary["".join(pair)] for pair in pairs]
        if merged != sorted(merged):
            raise ValueError("the byte-level tokenizer's ids must be in the order of its merges")
        self.a = tiktoken.Encoding("bytes", pat_str=SPLIT, special_tokens={}, mergeable_ranks={self.a_bytes[i]: i for i in vocabulary.values()})
        names = self.b.id_to_piece(list(range(self.b.get_piece_size())))
        self.b_bytes = [bytes([int(name[3:-1], 16)]) if self.b.is_byte(i) else name.replace("▁", " ").encode()
                        for i, name in enumerate(names)]
        self.a_length, self.b_length = (np.array([len(x) for x in side], np.int64) for side in (self.a_bytes, self.b_bytes))
        # What a token writes into the text of the groups: inside its side of a group, and at the end of it.
        self.written = [f"{i}{sign}" for side, end in ((self.a_bytes, "|"), (self.b_bytes, ";")) for i in range(len(side)) for sign in (",", end)]

    def encode(self, texts: list[str | None]) -> tuple[list[list[int]], list[list[int]]]:
        """Both tokenizers' ids of each text; none where its tokens don't give back the text after a space."""
        a = [self.a.encode_ordinary(f" {text or ''}") for text in texts]
        b = self.b.encode([text or "" for text in texts], num_threads=1)
        for k, text in enumerate(texts):
            whole = f" {text or ''}".encode()
            if not text or any(b"".join(map(side.__getitem__, ids)) != whole
                               for side, ids in ((self.a_bytes, a[k]), (self.b_bytes, b[k]))):
                a[k], b[k] = [], []
        return a, b


def align(tokenizers: Tokenizers, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray, list[str]]:
    """Align some texts: tokens of A and B for each, then each link's text, A id and B id, then the texts' groups.

    Groups read ``a1,a2|b1;a3|b2,b3``: the ids of A, then those of B, in the order of the text.
    """
    a_ids, b_ids = tokenizers.encode(texts)
    n_a, n_b = (np.array([len(ids) for ids in side], np.int64) for side in (a_ids, b_ids))
    a, b = (np.fromiter(chain.from_iterable(side), np.int64) for side in (a_ids, b_ids))
    # Both sides cover the same bytes, so places in all texts together can be compared.
    a_end, b_end = np.cumsum(tokenizers.a_length[a]), np.cumsum(tokenizers.b_length[b])
    near = np.searchsorted(b_end, a_end)
    a_last = np.flatnonzero(b_end[near] == a_end)
    b_last = near[a_last]
    a_group = np.searchsorted(a_last, np.arange(len(a)))
    b_group = np.searchsorted(b_last, np.arange(len(b)))
    said = np.empty(len(a) + len(b), np.int64)
    said[np.arange(len(a)) + np.append(0, b_last + 1)[a_group]] = 2 * a + (a_last[a_group] == np.arange(len(a)))
    said[np.arange(len(b)) + a_last[b_group] + 1] = 2 * (len(tokenizers.a_bytes) + b) + (b_last[b_group] == np.arange(len(b)))
    stops = np.cumsum(n_a + n_b)
    write = tokenizers.written.__getitem__
    groups = ["".join(map(write, said[start:stop].tolist()))[:-1] for start, stop in zip(stops - n_a - n_b, stops)]
    return n_a, n_b, np.searchsorted(np.cumsum(n_a), a_last, "right"), a[a_last], b[b_last], groups


def _pair_keys(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Pairs as numbers, in the order of their part, then B, then A."""
    low = (1 << PART_BITS) - 1
    return (b & low) << 55 | (b >> PART_BITS) << 32 | a


@functools.lru_cache(maxsize=1)
def _loaded(byte_spec: str, piece_model: bytes) -> Tokenizers:
    return Tokenizers(byte_spec, piece_model)


def _run(tokenizers: Tokenizers, batch: pa.RecordBatch) -> dict:
    """The run of some documents: their own results, the pairs by part, and the pair-and-document records."""
    docs, keys, owners = [], [], []
    for part in pieces(iter([batch]), most=CALL_BYTES):
        n_a, n_b, owner, a, b, groups = align(tokenizers, part.column("text").to_pylist())
        keys.append(_pair_keys(a, b))
        owners.append(owner + len(docs))
        n_groups = np.bincount(owner, minlength=part.num_rows)
        docs += [dict(zip(("doc_id", "n_a", "n_b", "n_groups", "groups"), row)) for row in
                 zip(part.column("doc_id").to_pylist(), n_a.tolist(), n_b.tolist(), n_groups.tolist(), groups)]
    key, owner = np.concatenate(keys), np.concatenate(owners)
    order = np.argsort(key, kind="stable")
    key, owner = key[order], owner[order]
    new_key = np.diff(key, prepend=-1) != 0
    pairs, links = key[new_key], np.diff(np.append(np.flatnonzero(new_key), len(key)))
    first = np.flatnonzero(new_key | (np.diff(owner, prepend=-1) != 0))
    records = _packed(np.diff(np.cumsum(new_key)[first], prepend=1), owner[first], np.diff(np.append(first, len(key))))
    parts, start = np.unique(pairs >> 55, return_index=True)
    segments = [{"part": part, "pairs": _packed(np.diff(pairs[i:j], prepend=0), links[i:j])}
                for part, i, j in zip(parts.tolist(), start, np.append(start[1:], len(pairs)))]
    return {"docs": docs, "segments": segments, "records": records}


def _merged(segments: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[tuple[np.ndarray, np.ndarray, list[tuple[int, slice, np.ndarray]]]]:
    """Merge sorted (pair, links) segments, one id of B at a time, by a heap of the segments' next ids.

    Yields the id's pairs, their total links, and for each segment that has any its number, its range, and
    which of the pairs these are.
    """
    starts = [np.flatnonzero(np.diff(pair >> 32, prepend=-1)) for pair, _ in segments]
    heap = [(int(pair[0] >> 32), k, 0) for k, (pair, _) in enumerate(segments) if len(pair)]
    heapq.heapify(heap)
    while heap:
        token, found = heap[0][0], []
        while heap and heap[0][0] == token:
            _, k, at = heap[0]
            begin = int(starts[k][at])
            if at + 1 < len(starts[k]):
                end = int(starts[k][at + 1])
                heapq.heapreplace(heap, (int(segments[k][0][end] >> 32), k, at + 1))
            else:
                end = len(segments[k][0])
                heapq.heappop(heap)
            found.append((k, slice(begin, end)))
        pairs, which = np.unique(np.concatenate([segments[k][0][own] for k, own in found]), return_inverse=True)
        total = np.zeros(len(pairs), np.int64)
        np.add.at(total, which, np.concatenate([segments[k][1][own] for k, own in found]))
        stops = np.cumsum([own.stop - own.start for _, own in found])
        yield pairs, total, [(k, own, which[stop - own.stop + own.start:stop]) for (k, own), stop in zip(found, stops)]


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[list[dict]]:
    """Rows of one (part, node) after the other, from sorted batches."""
    rows: list[dict] = []
    for batch in batches:
        for row in batch.to_pylist():
            if rows and (row["part"], row["node"]) != (rows[0]["part"], rows[0]["node"]):
                yield rows
                rows = []
            rows.append(row)
    if rows:
        yield rows


def _pairs_of(row: dict) -> tuple[np.ndarray, np.ndarray]:
    steps, links = _unpacked(row["pairs"], 2)
    return np.cumsum(steps), links


def _settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The total links of each segment's pairs, negative where the B id has a pair with more."""
    for rows in _groups(batches):
        segments = [_pairs_of(row) for row in rows]
        totals = [np.empty(len(pairs), np.int64) for pairs, _ in segments]
        for _, total, owners in _merged(segments):
            signed = np.where(total == total.max(), total, -total)
            for k, own, which in owners:
                totals[k][own] = signed[which]
        yield pa.RecordBatch.from_pylist([{"run": row["run"], "part": row["part"], "totals": _packed(total)}
                                          for row, total in zip(rows, totals)])


def _combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One segment in place of all those of a node."""
    for rows in _groups(batches):
        pairs, totals = zip(*((pairs, total) for pairs, total, _ in _merged([_pairs_of(row) for row in rows])))
        yield pa.RecordBatch.from_pylist([{"run": rows[0]["node"], "part": rows[0]["part"], "pairs": _packed(
            np.diff(np.concatenate(pairs), prepend=0), np.concatenate(totals))}])


def _hand_down(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The totals of a node's segments, from those of the node, whose row comes first."""
    for node, *rows in _groups(batches):
        pairs, total = _pairs_of(node)[0], _unpacked(node["totals"], 1)[0]
        yield pa.RecordBatch.from_pylist([{"run": row["run"], "part": row["part"], "totals": _packed(
            total[np.searchsorted(pairs, _pairs_of(row)[0])])} for row in rows])


def _corpus_totals(segments: DataFrame, n_runs: int, fan_in: int) -> DataFrame:
    """(run, part, totals) for segments of (run, part, pairs)."""
    n_nodes = -(-n_runs // fan_in)
    dealt = segments.withColumn("node", F.pmod(F.xxhash64("run"), F.lit(max(1, n_nodes))))

    def by_node(rows: DataFrame, *order: str) -> DataFrame:
        return rows.repartition("part", "node").sortWithinPartitions("part", "node", *order)

    if n_nodes <= 1:
        return by_node(dealt).mapInArrow(_settle, "run long, part long, totals binary")
    nodes = by_node(dealt).mapInArrow(_combine, "run long, part long, pairs binary").checkpoint()
    above = nodes.join(_corpus_totals(nodes, n_nodes, fan_in), ["run", "part"])
    rows = above.select(F.lit(None).cast("long").alias("run"), "part", "pairs", F.col("run").alias("node"), "totals").unionByName(
        dealt, allowMissingColumns=True)
    return by_node(rows, "run").mapInArrow(_hand_down, "run long, part long, totals binary")


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document's links with the highest count of their B id, and the sum of its links' counts."""
    for batch in batches:
        for k in range(batch.num_rows):
            docs = batch.column("docs").slice(k, 1).flatten()
            step, owner, n = _unpacked(batch.column("records")[k].as_py(), 3)
            parts = sorted(batch.column("parts")[k].as_py() or [], key=lambda part: part["part"])
            best, total = np.zeros((2, len(docs)), np.int64)
            if parts:
                count = np.concatenate([_unpacked(part["totals"], 1)[0] for part in parts])[np.cumsum(step)]
                np.add.at(best, owner, np.where(count > 0, n, 0))
                np.add.at(total, owner, np.abs(count) * n)
            fields = [docs.field(i) for i in range(docs.type.num_fields)]
            yield pa.RecordBatch.from_arrays([*fields[:4], fields[3], pa.array(best), pa.array(total), fields[4]],
                                             ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"])


def align_tokenizers(docs: DataFrame, byte_tokenizer: str, piece_model: str, keep: Callable[[Column], Column] = lambda groups: groups,
                     fan_in: int = FAN_IN) -> DataFrame:
    """Align both tokenizers' tokens in every text and count the linked pairs over all texts.

    ``docs`` needs doc_id and text; other columns are ignored. ``byte_tokenizer``
    is the path of a byte-level BPE tokenizer (JSON; A), which gets a space before
    the text, ``piece_model`` that of a SentencePiece model that adds one itself
    (B), both on the machine that plans the job. Special tokens' strings are plain text.

    Returns for every row doc_id, n_a and n_b (tokens), n_groups, n_links (pairs of
    tokens that end together), n_best (links whose pair is linked most often of
    all with the same B id, ties included), count_sum (over its links, how often
    the pair is linked in the corpus) and groups (see :func:`align`), as ``keep`` turns them
    into what is worth storing. NULL and empty texts, and those that the tokens
    don't give back, have no tokens and empty groups. Repeated rows count as
    often as they occur. An empty table gives an empty result.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    with open(byte_tokenizer, encoding="utf-8") as spec, open(piece_model, "rb") as model:
        files = docs.sparkSession.sparkContext.broadcast((spec.read(), model.read()))

    def runs_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = _loaded(*files.value)
        for batch in pieces(batches, most=RUN_BYTES):
            yield pa.RecordBatch.from_pylist([_run(tokenizers, batch)], _run_schema)

    kept = F.transform("docs", lambda doc: doc.withField("groups", keep(doc["groups"])))
    runs = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(runs_of, RUNS)
            .select(F.monotonically_increasing_id().alias("run"), kept.alias("docs"), "segments", "records").checkpoint())
    segments = runs.select("run", F.explode("segments").alias("segment")).select("run", "segment.part", "segment.pairs")
    totals = (_corpus_totals(segments, runs.count(), fan_in).groupBy("run")
              .agg(F.collect_list(F.struct("part", "totals")).alias("parts")))
    return runs.join(totals, "run", "left").select("docs", "records", "parts").mapInArrow(
        _add_up, "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string")


def alignment_digests(docs: DataFrame, byte_tokenizer: str, piece_model: str) -> DataFrame:
    """:func:`align_tokenizers` with a hash in place of the groups; texts without tokens keep ''."""
    found = align_tokenizers(docs, byte_tokenizer, piece_model, lambda groups: F.when(groups == "", "").otherwise(F.sha2(groups, 256)))
    return found.withColumnRenamed("groups", "groups_sha256")
