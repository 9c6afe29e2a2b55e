"""Dense 1..n numbering in key order without a single-partition window.

``row_number().over(Window.orderBy(key))`` moves every row into one task.
Here rows are range-partitioned on the key and sorted within partitions;
``monotonically_increasing_id`` then carries (partition, position). After
the frame is materialised with a reliable checkpoint (so that positions are
fixed even if an executor is lost), per-partition counts -- one row per
partition, a bounded frame -- give each partition its offset.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from qualnet.session import ensure_checkpoint_dir

_POS_BITS = 33


def dense_sequence(df: DataFrame, order: Sequence[str], name: str = "seq",
                   partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 1..n in ascending order of ``order`` (rows must be distinct in it)."""
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(n_parts, *order)
              .sortWithinPartitions(*order)
              .withColumn("_mid", F.monotonically_increasing_id()))
    staged = ranged.checkpoint(eager=True)
    part = F.shiftright(F.col("_mid"), _POS_BITS)
    pos = F.col("_mid").bitwiseAND(F.lit((1 << _POS_BITS) - 1))
    counts = staged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"))
    offsets = F.broadcast(offsets.fillna(0, ["_offset"]))
    return (staged.join(offsets, part == F.col("_part"))
            .withColumn(name, F.col("_offset") + pos + F.lit(1))
            .drop("_mid", "_part", "_offset"))
