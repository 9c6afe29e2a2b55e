"""Monthly facts-over-time counts over a stream of condition facts.

Facts arrive in load order; a fact loaded months after it started must
still update its month, so there is no lateness cut-off and no watermark.
Each fact becomes two keyed records -- ('r', occurrence id) and ('p',
person id) -- under its (site, month). Records are first made distinct
within each Arrow batch of a partition (stateless, before the shuffle, so
many copies of one fact do not all travel to one task); then one streaming
de-duplication over (site, month, kind, key) drops repeated facts and
repeated persons across batches, and one aggregation counts what is left:
rows and distinct persons per site and month. Both states live in the checkpoint folder, so a restarted
query resumes from the last committed batch without losing or
double-counting rows. After each batch the complete aggregate
(sites x months, small) is committed as a new table version, so a replayed
batch commits the same rows again and readers never see a partial one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from qualnet.operators.facts_over_time import seasonal_heuristic
from qualnet.session import DEFAULT_CONF

STATE_STORE = "spark.sql.streaming.stateStore."

FACT_SCHEMA = T.StructType([
    T.StructField("condition_occurrence_id", T.LongType()),
    T.StructField("person_id", T.LongType()),
    T.StructField("site", T.StringType()),
    T.StructField("condition_concept_id", T.LongType()),
    T.StructField("condition_source_value", T.StringType()),
    T.StructField("condition_start_date", T.DateType()),
    T.StructField("condition_end_date", T.DateType()),
    T.StructField("visit_occurrence_id", T.LongType()),
    T.StructField("condition_type", T.StringType()),
    T.StructField("loaded_at", T.TimestampType()),
])


KEYS = ["site", "month_end", "kind", "key"]


def _distinct_in_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct keyed records of each Arrow batch (a map-side combine before the shuffle).

    Streaming de-duplication has no partial step of its own: without this,
    every copy of a fact travels to the one task owning its key.
    """
    for batch in batches:
        if batch.num_rows:
            yield from pa.Table.from_batches([batch]).group_by(KEYS).aggregate([]).select(KEYS).to_batches()


def monthly_counts_stream(facts: DataFrame, persons: bool = True) -> DataFrame:
    """Streaming (or batch) frame of rows and distinct persons per site and month.

    Without ``persons``, only rows are counted, and no person is remembered.
    """
    month = F.last_day("condition_start_date")
    records = [F.struct(F.lit("r").alias("kind"), F.col("condition_occurrence_id").alias("key")),
               F.struct(F.lit("p").alias("kind"), F.col("person_id").alias("key"))]
    keyed = facts.select("site", month.alias("month_end"), F.inline(F.array(*records[:2 if persons else 1])))
    once = keyed.mapInArrow(_distinct_in_batch, keyed.schema).dropDuplicates(KEYS)
    return once.groupBy("site", "month_end").agg(
        F.count(F.when(F.col("kind") == "r", 1)).alias("row_cts"),
        F.count(F.when(F.col("kind") == "p", 1)).alias("row_pts"))


def site_month_heuristic(counts: DataFrame) -> DataFrame:
    """The seasonal heuristic of monthly counts, per site."""
    return seasonal_heuristic(counts, ["site"]).select("site", "month_end", "row_cts", "check")


def newest_result(spark: SparkSession, target: str) -> DataFrame:
    """What the last batch wrote to ``target``: one row per site and month.

    A batch that was interrupted and written again has its rows twice; they count once.
    """
    written = spark.read.parquet(target)
    last = written.agg(F.max("batch")).first()[0]
    return written.filter(F.col("batch") == F.lit(last)).drop("batch").dropDuplicates(["site", "month_end"])


def start_heuristic(spark: SparkSession, source_dir: str, checkpoint_dir: str, target: str, **options) -> StreamingQuery:
    """Keep the seasonal heuristic of each site's months up to date while facts arrive.

    The stream remembers each month's count. After a batch, all months are compared anew from these
    counts, a few hundred for a site, so a late fact corrects its own month and every month that has
    this one as a neighbour, also where a new month shifts the neighbours. ``options`` are those of
    :func:`start_monthly_counts`.
    """
    return start_monthly_counts(spark, source_dir, checkpoint_dir, target, persons=False, shape=site_month_heuristic, **options)


def start_monthly_counts(spark: SparkSession, source_dir: str, checkpoint_dir: str, target: str,
                         max_files_per_trigger: int | None = 1,
                         fmt: str = "parquet", available_now: bool = True, persons: bool = True,
                         shape: Callable[[DataFrame], DataFrame] = lambda counts: counts) -> StreamingQuery:
    """Start the streaming count over files arriving in ``source_dir``.

    Every batch adds the full aggregate (complete mode), as ``shape`` turns it into a result, to the Parquet
    folder ``target`` with the batch's number; :func:`newest_result` reads the last one. The query's progress
    and state are in ``checkpoint_dir``, which must be a shared, durable folder on a cluster. Each
    ``checkpoint_dir`` has a ``target`` of its own.
    The state grows with the facts, so the session's streams keep it on disk.
    """
    for key in DEFAULT_CONF:
        if key.startswith(STATE_STORE):
            spark.conf.set(key, DEFAULT_CONF[key])
    reader = spark.readStream.schema(FACT_SCHEMA).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    counts = monthly_counts_stream(reader.load(source_dir), persons)

    def sink(batch: DataFrame, batch_id: int) -> None:
        shape(batch).withColumn("batch", F.lit(batch_id)).write.mode("append").parquet(target)

    writer = (counts.writeStream.outputMode("complete").option("checkpointLocation", checkpoint_dir)
              .foreachBatch(sink))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
