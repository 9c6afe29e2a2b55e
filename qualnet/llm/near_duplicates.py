"""Near-duplicate documents by a multi-index Hamming join of b-bit MinHash signatures.

A document is its set of distinct five-word shingles. Its signature has 32
symbols of 16 bits, each from one MinHash, in 8 chunks of 4. By the pigeonhole
principle two signatures that differ in at most 15 symbols differ in at most
one symbol of some chunk. Every chunk is therefore indexed under its four
variants with one symbol left out, and all such pairs meet under a variant.
(A pair at the similarity threshold of 0.75 differs in 8 symbols on average.)

Documents that meet and have close signatures form candidate clusters. Within
these, links are confirmed on the full shingle sets. Nothing is capped: large
groups are dealt out in tiles, and no list of pairs is ever written, only each
row's smallest connected row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qualnet.llm.graph import connected_components
from qualnet.llm.groups import join_index, linked_rows, tiles, together, whole_groups
from qualnet.llm.words import U64, find_words, mix, pieces, shingle_hashes
from qualnet.session import ensure_checkpoint_dir

SHINGLE = 5
MIN_PERCENT = 75
SYMBOLS, CHUNK = 32, 4
#: Pairs that share an index entry are looked at up to this distance, beyond the guaranteed 15.
MAX_DISTANCE = 18
#: Rows of an index entry, and shingles of a cluster, that make one block of a tile.
BLOCK_ROWS = 4096
BLOCK_SHINGLES = 1_000_000

_factors = np.random.default_rng(6).integers(1, 1 << 63, SYMBOLS, dtype=np.uint64) * U64(2) + U64(1)


def distinct_sets(hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort each text's hashes and drop repeats."""
    order = np.lexsort((hashes, owner := np.repeat(np.arange(len(first) - 1), np.diff(first))))
    hashes = hashes[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return hashes[new], np.concatenate([[0], np.cumsum(new)])[first]


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches):
        sets, first = distinct_sets(*shingle_hashes(find_words(batch.column("text")), SHINGLE))
        size = np.diff(first)
        full = np.flatnonzero(size)
        signature = np.zeros((batch.num_rows, SYMBOLS), np.uint16)
        name = np.zeros((2, batch.num_rows), U64)
        if len(full):
            starts = first[:-1][full]
            for k, factor in enumerate(_factors):
                signature[full, k] = np.minimum.reduceat(sets * factor, starts) & U64(0xFFFF)
            name[0, full] = np.add.reduceat(sets, starts)
            name[1, full] = np.add.reduceat(mix(sets), starts)
        chunks = signature.view(np.int64).ravel()
        offsets = pa.array(np.arange(batch.num_rows + 1, dtype=np.int32) * (SYMBOLS // CHUNK))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(size.astype(np.int64)), pa.array(name[0].view(np.int64)),
             pa.array(name[1].view(np.int64)), pa.ListArray.from_arrays(offsets, pa.array(chunks))],
            ["doc_id", "n_shingles", "set_a", "set_b", "chunks"])


def _close_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Link the rows of each index entry whose signatures are close."""
    for table, group in whole_groups(batches, ["part", "value", "tile_a", "tile_b"]):
        ids = table.column("id").to_numpy()
        symbols = (table.column("chunks").combine_chunks().flatten().to_numpy()
                   .view(np.uint16).reshape(-1, SYMBOLS))
        root = linked_rows(group, lambda a, b: (symbols[a] != symbols[b]).sum(1) <= MAX_DISTANCE)
        yield from _links(ids, root)


def _similar_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Link the documents of each cluster whose shingle sets are similar enough."""
    for table, group in whole_groups(batches, ["cluster", "tile_a", "tile_b"]):
        ids = table.column("id").to_numpy()
        parts = [distinct_sets(*shingle_hashes(find_words(p.column("text")), SHINGLE))
                 for p in pieces(table.to_batches())]
        sizes = np.concatenate([np.diff(first) for _, first in parts])
        codes = np.unique(np.concatenate([sets for sets, _ in parts]), return_inverse=True)[1]
        first = np.concatenate([[0], np.cumsum(sizes)])
        root, marked = np.arange(len(ids)), np.zeros(int(codes.max(initial=0)) + 1, np.int64)
        ends = np.searchsorted(group, group, "right")
        for row in range(len(ids)):
            other = np.arange(row + 1, ends[row])
            other = other[(root[other] != root[row])
                          & (100 * np.minimum(sizes[other], sizes[row])
                             >= MIN_PERCENT * np.maximum(sizes[other], sizes[row]))]
            if not len(other):
                continue
            marked[own := codes[first[row]:first[row + 1]]] = 1
            low, high = other[0], other[-1] + 1
            shared = np.add.reduceat(marked[codes[first[low]:first[high]]], first[low:high] - first[low])
            marked[own] = 0
            shared = shared[other - low]
            hit = other[100 * shared >= MIN_PERCENT * (sizes[other] + sizes[row] - shared)]
            root[np.isin(root, root[hit])] = root[row]
        yield from _links(ids, root)


def _links(ids: np.ndarray, root: np.ndarray) -> Iterator[pa.RecordBatch]:
    linked = np.flatnonzero(ids != ids[root])
    if len(linked):
        yield pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(ids[root[linked]])], ["a", "b"])


def _candidates(texts: DataFrame) -> DataFrame:
    """Clusters (node, component) of documents whose signatures meet in the index."""
    # A chunk with one of its symbols blanked is a variant; (part, value) names it.
    variants = F.array(*[F.struct(F.lit(j).alias("omitted"),
                                  F.col("chunk").bitwiseAND(F.lit(~(0xFFFF << 16 * j) if j < CHUNK - 1
                                                                  else (1 << 48) - 1)).alias("value"))
                         for j in range(CHUNK)])
    entries = (texts.select("id", F.posexplode("chunks").alias("chunk_no", "chunk"))
               .select("id", "chunk_no", F.explode(variants).alias("v"))
               .select("id", (F.col("chunk_no") * CHUNK + F.col("v.omitted")).alias("part"),
                       F.col("v.value").alias("value")))
    shared = (entries.groupBy("part", "value").agg(F.count("*").alias("n")).filter("n > 1")
              .select("part", "value", F.ceil(F.col("n") / BLOCK_ROWS).alias("blocks")))
    met = (tiles(join_index(entries, shared, ["part", "value"]), "blocks", "id")
           .join(texts.select("id", "chunks"), "id"))
    near = (together(met, ["part", "value", "tile_a", "tile_b"])
            .mapInArrow(_close_signatures, "a long, b long"))
    return connected_components(near, "a", "b")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of 0.75 or more.

    ``docs`` needs doc_id and text; other columns are ignored. Returns one row
    for each row of docs: doc_id, n_shingles (size of the set), component_id
    (smallest doc_id reachable over links) and kept (doc_id = component_id).

    A text with one to four words has its whole sequence as its only shingle.
    NULL, empty and blank texts have no shingles and stand alone. Repeated rows
    fall into one component. A row without a doc_id links nothing of its own
    and has a NULL component_id unless its text occurs elsewhere. An empty
    table gives an empty result.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    prints = docs.mapInArrow(
        _fingerprints, "doc_id long, n_shingles long, set_a long, set_b long, chunks array<long>").checkpoint()
    texts = (prints.filter("n_shingles > 0 AND doc_id IS NOT NULL").groupBy("set_a", "set_b")
             .agg(F.min("doc_id").alias("id"), F.first("n_shingles").alias("size"), F.first("chunks").alias("chunks"))
             .checkpoint())
    clusters = (_candidates(texts.select("id", "chunks"))
                .select(F.col("node").alias("id"), F.col("component").alias("cluster"))
                .join(texts.select("id", "size"), "id"))
    blocks = clusters.groupBy("cluster").agg(F.ceil(F.sum("size") / BLOCK_SHINGLES).alias("blocks"))
    members = (tiles(join_index(clusters, blocks, ["cluster"]), "blocks", "id")
               .select("cluster", "tile_a", "tile_b", "id"))
    confirmed = (together(members.join(docs.withColumnRenamed("doc_id", "id"), "id"), ["cluster", "tile_a", "tile_b"])
                 .mapInArrow(_similar_sets, "a long, b long"))
    found = connected_components(confirmed, "a", "b").select(F.col("node").alias("id"), "component")
    named = texts.join(found, "id", "left").select("set_a", "set_b", F.coalesce("component", "id").alias("component"))
    alone = F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id"))
    return (prints.join(named, ["set_a", "set_b"], "left")
            .select("doc_id", "n_shingles", alone.alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False))))


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """Keep one document of each group, the one with the smallest doc_id, with all its columns.

    Rows that repeat a kept doc_id are the same document and stay.
    """
    gone = near_duplicates(docs).filter("NOT kept AND doc_id IS NOT NULL").select(F.col("doc_id").alias("_gone_id"))
    return docs.join(gone, docs.doc_id == gone._gone_id, "left_anti")
