"""Result tables: those of one run, in a folder of its own, and those that grow from run to run.

All are plain Parquet or CSV folders that Spark commits. No run overwrites or
removes what another one wrote, so a reader is never disturbed; retiring old
run folders is the operator's choice.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from qualnet.session import ensure_checkpoint_dir

DEFAULT_WRITE_PARALLELISM = 8


class RunFolder:
    """The tables of one run (local, HDFS or object store), each written once."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def write(self, name: str, df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
        """Write ``df``, parted by ``by``, and return it read back; a table that is there already is an error.

        It is read with its known schema, since a parted table without rows has no file that could tell it.
        """
        df.write.mode("errorifexists").partitionBy(*by).parquet(self.path(name))
        return self.spark.read.schema(df.schema).parquet(self.path(name)).select(*df.columns)

    def write_many(self, tables: Mapping[str, DataFrame | Callable[[], DataFrame]],
                   parallelism: int | None = None) -> dict[str, DataFrame]:
        """Write several tables at once and return them read back.

        A table may be given as a frame or as a function building it; a
        builder runs in the writing thread, so planning one table overlaps
        with running the others. Up to ``parallelism`` writes run at once
        (default: the session's ``qualnet.write.parallelism``, else 8), so small
        tables share the cluster instead of queueing behind each other.
        """
        if parallelism is None:
            parallelism = int(self.spark.conf.get("qualnet.write.parallelism", str(DEFAULT_WRITE_PARALLELISM)))

        def write(name: str) -> DataFrame:
            df = tables[name]
            return self.write(name, df() if callable(df) else df)

        with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
            return dict(zip(tables, pool.map(write, tables)))

    def write_csv(self, name: str, df: DataFrame, by: Sequence[str] = ()) -> str:
        """CSV export with a header, one sub-folder per value of ``by``; NULL is written as an empty field."""
        (df.write.mode("errorifexists").partitionBy(*by).option("header", True)
         .option("nullValue", "").option("emptyValue", "\"\"").csv(self.path(name)))
        return self.path(name)

    def read_csv(self, name: str, schema: T.StructType | str | None = None) -> DataFrame:
        reader = self.spark.read.option("header", True)
        return (reader.schema(schema) if schema is not None else reader).csv(self.path(name))


def read_lasting(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path`` with all columns it ever had, or None before its first rows."""
    try:
        return spark.read.option("mergeSchema", True).parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def append_distinct(rows: DataFrame, path: str, initial: DataFrame | None = None) -> DataFrame:
    """Add the rows that the table at ``path`` lacks, and return the table.

    A table that is not there yet starts with ``initial``. Columns are matched by
    name, NULL equals NULL, and earlier rows have NULL in new columns. Only new
    rows are written, into new files: appending the same rows twice writes nothing.
    They are found, and kept in the checkpoint folder, before any is written.
    """
    spark = rows.sparkSession
    stored = read_lasting(spark, path)
    if stored is None:
        new = (rows if initial is None else initial.unionByName(rows, allowMissingColumns=True)).distinct()
        new.write.mode("append").parquet(path)
        return spark.read.schema(new.schema).parquet(path)
    ensure_checkpoint_dir(spark)
    given = stored.limit(0).unionByName(rows, allowMissingColumns=True).distinct()
    stored = spark.read.schema(given.schema).parquet(path)
    same = [F.col(f"given.`{c}`").eqNullSafe(F.col(f"stored.`{c}`")) for c in given.columns]
    missing = given.alias("given").join(stored.alias("stored"), same, "left_anti").checkpoint()
    if not missing.isEmpty():
        missing.write.mode("append").parquet(path)
    return spark.read.schema(given.schema).parquet(path)
