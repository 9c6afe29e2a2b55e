"""Groups of rows inside tasks: whole groups from sorted batches, and their linked rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_index(rows: DataFrame, index: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Join rows with a table aggregated by ``keys`` so that Spark can split a key that holds many rows.

    An aggregate directly under a join keeps its partitioning, and Spark then
    leaves all rows of a key in one task. The hash as a further key makes both
    sides plain shuffles, which adaptive execution splits.
    """
    named = F.xxhash64(*keys).alias("_named")
    return rows.select("*", named).join(index.select("*", named), [*keys, "_named"]).drop("_named")


def tiles(rows: DataFrame, blocks: str, key: str) -> DataFrame:
    """Copy each row into the tiles of its group, so that every pair of rows meets in some tile.

    A group of ``blocks`` blocks has a tile for each pair of blocks; a group of
    one block has one tile. A tile holds at most two blocks, however large the
    group is. Adds ``tile_a`` and ``tile_b``.
    """
    own = F.pmod(F.xxhash64(key), F.col(blocks)).cast("int")
    return (rows.withColumn("_own", own)
            .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col(blocks).cast("int") - 1)))
            .withColumn("tile_a", F.least("_own", "_other")).withColumn("tile_b", F.greatest("_own", "_other"))
            .drop("_own", "_other", blocks))


def together(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Bring the rows of each group into one task, next to each other."""
    return rows.repartition(*keys).sortWithinPartitions(*keys)


def whole_groups(batches: Iterator[pa.RecordBatch], keys: Sequence[str],
                 ) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Regroup sorted batches into tables of whole groups; yields (table, group number of each row)."""
    def numbers(table: pa.Table) -> np.ndarray:
        change = np.zeros(table.num_rows, bool)
        for key in keys:
            values = table.column(key).to_numpy()
            change[1:] |= values[1:] != values[:-1]
        return np.cumsum(change)

    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = [tuple(batch.column(batch.schema.get_field_index(k))[at].as_py() for k in keys)
                for at in (0, batch.num_rows - 1)]
        if held and ends[0] == last == ends[1]:
            held.append(batch)
            continue
        table = pa.Table.from_batches([*held, batch])
        group = numbers(table)
        cut = int(np.searchsorted(group, group[-1]))
        if cut:
            yield table.slice(0, cut), group[:cut]
        held = table.slice(cut).combine_chunks().to_batches()
        last = ends[1]
    if held:
        table = pa.Table.from_batches(held)
        yield table, np.zeros(table.num_rows, np.int64)


def merge(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the trees of rows a[i] and b[i]; ``root`` names each row's smallest connected row."""
    while True:
        x, y = root[a], root[b]
        apart = x != y
        if not apart.any():
            return
        np.minimum.at(root, np.maximum(x, y)[apart], np.minimum(x, y)[apart])
        while True:
            above = root[root]
            if np.array_equal(above, root):
                break
            root[:] = above


def linked_rows(group: np.ndarray, near: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """Each row's smallest row connected to it by ``near`` pairs within its group.

    Rows already connected are not compared again, so a group of copies costs
    about one comparison a row; no pairs are kept.
    """
    n = len(group)
    root, at = np.arange(n), np.arange(n)
    end = np.searchsorted(group, group, "right")
    step = 1
    at = at[end[at] - at > step]
    while len(at):
        a = at[root[at] != root[at + step]]
        if len(a):
            hit = a[near(a, a + step)]
            if len(hit):
                merge(root, hit, hit + step)
        step += 1
        at = at[end[at] - at > step]
    return root
