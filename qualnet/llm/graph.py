"""Connected components of a link table, distributed over the cluster."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qualnet.llm.groups import join_index, merge
from qualnet.session import brief_shuffles, ensure_checkpoint_dir

#: Links that a task contracts at once.
HELD_LINKS = 1 << 20


def _stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Link each node to the smallest one that it is connected to, among HELD_LINKS links or a batch more."""
    held: list[pa.RecordBatch] = []

    def contracted() -> pa.RecordBatch:
        links = pa.Table.from_batches(held)
        nodes, ends = np.unique(np.concatenate([links.column(end).to_numpy() for end in ("u", "v")]), return_inverse=True)
        root = np.arange(len(nodes))
        merge(root, *np.split(ends, 2))
        linked = np.flatnonzero(root != np.arange(len(nodes)))
        return pa.RecordBatch.from_arrays([pa.array(nodes[linked]), pa.array(nodes[root[linked]])], ["u", "v"])

    for batch in batches:
        held.append(batch)
        if sum(part.num_rows for part in held) >= HELD_LINKS:
            yield contracted()
            held.clear()
    if held:
        yield contracted()


def _only_stars(edges: DataFrame) -> bool:
    """Whether every node either has one smaller neighbour and no larger one, or larger ones only."""
    ends = edges.select(F.explode(F.array(
        F.struct(F.col("u").alias("node"), F.lit(1).alias("smaller"), F.lit(0).alias("larger")),
        F.struct(F.col("v").alias("node"), F.lit(0).alias("smaller"), F.lit(1).alias("larger")))).alias("end")).select("end.*")
    return not (ends.groupBy("node").agg(F.sum("smaller").alias("smaller"), F.max("larger").alias("larger"))
                .agg(F.count_if(F.expr("smaller + larger > 1 AND smaller > 0"))).first()[0])


def _to_smallest(arcs: DataFrame) -> DataFrame:
    """Each node's smallest neighbour (or itself), joined back to its arcs."""
    least = arcs.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return join_index(arcs, least, ["u"])


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """Return (node, component): component is the smallest node reachable over the links.

    ``a`` and ``b`` are columns of whole numbers. Tasks first contract the links
    that they hold, then those that share their larger node. What is left is
    contracted in turns: every node hands its larger neighbours, then its
    smaller ones, to its smallest neighbour, until only stars around each
    component's smallest node are left. The rounds grow with the logarithm of
    the nodes; each has many stages, which the driver keeps account of, so none
    is run on links that are stars already. Each round is written to the
    session's checkpoint folder, so a lost executor costs no earlier round.
    Links of a node to itself and NULL ends are ignored; nodes without a link to
    another do not appear.
    """
    ensure_checkpoint_dir(links.sparkSession)
    with brief_shuffles(links.sparkSession):
        edges = (links.select(F.greatest(a, b).cast("long").alias("u"), F.least(a, b).cast("long").alias("v")).filter("u > v")
                 .mapInArrow(_stars, "u long, v long").repartition("u").mapInArrow(_stars, "u long, v long")
                 .distinct().checkpoint())
        while not _only_stars(edges):
            both = edges.select(F.explode(F.array(F.struct("u", "v"), F.struct(F.col("v").alias("u"), F.col("u").alias("v"))))
                                .alias("arc")).select("arc.*")
            large = (_to_smallest(both).filter("v > u")
                     .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
            edges = (_to_smallest(large).select(F.explode(F.array("u", "v")).alias("u"), F.col("m").alias("v"))
                     .filter("u > v").distinct().checkpoint())
    return (edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
            .unionAll(edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()))
