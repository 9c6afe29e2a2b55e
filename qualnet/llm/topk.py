"""Exact top-k search: tiled matrix products, partial selection and tree merging.

Vectors are packed into binary rows with the smallest integers that hold them.
Candidates are dealt into shards and queries into blocks, both of bounded size.
A task takes one block against one shard, tile by tile: each tile is a matrix
product, of which only scores above a query's k best so far are looked at. The
lists are then merged in a tree, a bounded number at a time, so no task ever
sees all lists of a query.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from qualnet.session import ensure_checkpoint_dir

#: Vectors of a tile: candidates and queries.
TILE_ROWS = 4096
QUERY_ROWS = 1024
#: The most candidates of a shard, and queries of a block. Each side is sent once for every part of the other.
PART_ROWS = 1 << 17
#: Lists of a query that one merging step takes together.
FAN_IN = 64

PACKED = "width int, ids binary, parts binary"
CELL = ["width", "shard", "block"]
NOTHING = np.iinfo(np.int64).min


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Vectors of one length as one row: their length, ids, and parts."""
    for batch in batches:
        lengths = pc.list_value_length(batch.column("vector")).to_numpy(zero_copy_only=False)
        for width in np.unique(lengths):
            for rows in np.split(of_width := np.flatnonzero(lengths == width), range(TILE_ROWS, len(of_width), TILE_ROWS)):
                some = batch.take(pa.array(rows))
                parts = some.column("vector").flatten().to_numpy(zero_copy_only=False)
                kind = np.promote_types(np.min_scalar_type(min(parts.min(initial=0), -1)), np.min_scalar_type(-1 - parts.max(initial=0)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([width], pa.int32()), pa.array([some.column("vec_id").to_numpy().tobytes()], pa.binary()),
                     pa.array([parts.astype(kind).tobytes()], pa.binary())], ["width", "ids", "parts"])


def _unpacked(packs: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The ids in ascending order, and the vectors as rows of a matrix."""
    ids, vectors = [], []
    for width, names, parts in zip(*(packs.column(name).to_pylist() for name in ("width", "ids", "parts"))):
        ids.append(np.frombuffer(names, np.int64))
        size = len(parts) // (len(ids[-1]) * width) if width else 1
        vectors.append(np.frombuffer(parts, f"i{size}").reshape(len(ids[-1]), width))
    ids = np.concatenate(ids)
    order = np.argsort(ids, kind="stable")
    return ids[order], np.concatenate(vectors)[order]


def _product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact products of all rows of ``a`` with all rows of ``b``, in the fastest type that can hold them."""
    bound = max(-float(a.min(initial=0)), float(a.max(initial=0))) * max(-float(b.min(initial=0)), float(b.max(initial=0))) * max(1, a.shape[1])
    # Floating-point products are exact while every partial sum fits the mantissa.
    kind = np.float32 if bound < 2**24 else np.float64 if bound < 2**53 else np.int64
    return a.astype(kind) @ b.astype(kind).T


def tile_scores(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact integer products of all rows of ``a`` with all rows of ``b``."""
    return _product(a, b).astype(np.int64)


def _best(queries: np.ndarray, asked: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """Each query's k best candidates: places of queries, ids and scores. ``ids`` ascend, so of equal scores the first stay."""
    row, name, score = (np.zeros(0, np.int64) for _ in range(3))
    worst = np.full(len(queries), NOTHING)
    for start in range(0, len(ids), TILE_ROWS):
        there = ids[start:start + TILE_ROWS]
        scores = _product(asked, vectors[start:start + TILE_ROWS])
        if np.isin(queries, there).any():
            scores[queries[:, None] == there] = NOTHING
        better = scores > worst.astype(scores.dtype)[:, None]
        if len(there) > k and (worst == NOTHING).any():
            better &= scores >= np.partition(scores, len(there) - k, axis=1)[:, len(there) - k, None]
        new, at = np.nonzero(better)
        if not len(new):
            continue
        row, name, score = (np.concatenate(x) for x in ((row, new), (name, there[at]), (score, scores[new, at].astype(np.int64))))
        order = np.lexsort((name, -score, row))
        place = np.arange(len(row)) - np.searchsorted(row[order], row[order])
        row, name, score = (x[order[place < k]] for x in (row, name, score))
        last = place[place < k] == k - 1
        worst[row[last]] = score[last]
    return row, name, score


def _best_of_cell(k: int):
    def search(shard: pa.Table, block: pa.Table) -> pa.Table:
        found = [(np.zeros(0, np.int64),) * 3]
        if shard.num_rows and block.num_rows:
            (ids, vectors), (queries, asked) = _unpacked(shard), _unpacked(block)
            for start in range(0, len(queries), QUERY_ROWS):
                some = queries[start:start + QUERY_ROWS]
                row, name, score = _best(some, asked[start:start + QUERY_ROWS], ids, vectors, k)
                found.append((some[row], name, score))
        query, name, score = map(np.concatenate, zip(*found))
        number = np.full(len(query), shard.column("shard")[0].as_py() if shard.num_rows else 0, np.int32)
        return pa.table({"query_id": query, "shard": number, "vec_id": name, "score": score})
    return search


def _dealt(packs: DataFrame, name: str, least: int = 1) -> tuple[DataFrame, int]:
    """Packed vectors dealt into ``least`` parts or more, if there are as many tiles, and their number."""
    packs = packs.withColumn("pack", F.monotonically_increasing_id()).checkpoint()
    rows, n_packs = packs.agg(F.coalesce(F.sum(F.octet_length("ids")), F.lit(0)) / 8, F.count("*")).first()
    n = max(1, -(-int(rows) // PART_ROWS), min(least, n_packs))
    return packs.withColumn(name, F.pmod(F.xxhash64("pack"), F.lit(n)).cast("int")).drop("pack"), n


def top_k(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """The k vectors with the highest inner product for each query, exactly.

    ``vectors`` needs vec_id and vector (array of long); other columns are
    ignored. Rows for which ``is_query`` holds are queries, all rows but the
    query's own id are candidates. Returns query_id, rank (from 1), vec_id and
    score; ties go to the smaller vec_id. Queries with fewer than k candidates
    get all of them; of several vectors with a query's id the smallest asks.

    Only vectors of the same length are compared. NULL vectors, vectors with
    NULL parts and rows without an id take no part. Repeated rows are repeated
    candidates. Scores must fit 64 bits. An empty table gives an empty result.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    asked = F.coalesce(is_query, F.lit(False)).alias("asked")
    vectors = (vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("vector").cast("array<long>").alias("vector"), asked)
               .filter("vec_id IS NOT NULL AND vector IS NOT NULL AND NOT exists(vector, x -> x IS NULL)"))
    queries = vectors.filter("asked").groupBy("vec_id").agg(F.min("vector").alias("vector"))
    shards, n_shards = _dealt(vectors.select("vec_id", "vector").mapInArrow(_pack, PACKED), "shard",
                              2 * vectors.sparkSession.sparkContext.defaultParallelism)
    blocks, n_blocks = _dealt(queries.mapInArrow(_pack, PACKED), "block")
    # Every shard meets every block.
    sides = (shards.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))),
             blocks.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(n_shards - 1)))))
    shards, blocks = (side.repartition(n_shards * n_blocks, *CELL).groupBy(*CELL) for side in sides)
    best = shards.cogroup(blocks).applyInArrow(_best_of_cell(k), "query_id long, shard int, vec_id long, score long")
    order = [F.desc("score"), F.asc("vec_id")]
    while n_shards > FAN_IN:
        n_shards = -(-n_shards // FAN_IN)
        best = (best.withColumn("shard", F.pmod("shard", F.lit(n_shards)).cast("int"))
                .withColumn("place", F.row_number().over(Window.partitionBy("query_id", "shard").orderBy(*order)))
                .filter(F.col("place") <= k).drop("place"))
    return (best.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(*order)))
            .filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))


def quantised(embeddings: DataFrame) -> DataFrame:
    """Embeddings as whole numbers: floor(256 x) of each part; those with a NULL or non-finite part are left out."""
    part = F.col("embedding").cast("array<double>")
    finite = ~F.exists(part, lambda x: F.coalesce(F.isnan(x) | (F.abs(x) == float("inf")), F.lit(True)))
    return embeddings.filter(F.col("embedding").isNotNull() & finite).select(
        "vec_id", F.transform(part, lambda x: F.floor(x * 256)).alias("vector"))
