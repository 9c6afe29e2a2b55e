"""Reading check results, clinical tables and spec files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


class TableFolder:
    """A folder of Parquet tables, one ``<name>.parquet`` per table.

    Scans are lazy; Catalyst prunes columns and pushes filters into the
    Parquet reader, so asking for a table costs nothing until it is used.
    Schemas are remembered per path and modification time, so repeated scans
    of an unchanged table skip footer inference.
    """

    _schemas: dict[tuple[str, int], T.StructType] = {}

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def _stamp(self, path: str) -> int:
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        fs = p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return fs.getFileStatus(p).getModificationTime()

    def table(self, name: str, columns: Sequence[str] | None = None) -> DataFrame:
        path = self.path(name)
        key = (path, self._stamp(path))
        schema = self._schemas.get(key)
        if schema is None:
            df = self.spark.read.parquet(path)
            self._schemas[key] = df.schema
        else:
            df = self.spark.read.schema(schema).parquet(path)
        return df.select(*columns) if columns else df

    def __getitem__(self, name: str) -> DataFrame:
        return self.table(name)


def read_spec_csv(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Read a spec CSV with a header and an explicit schema.

    Spec files may start with a UTF-8 byte-order mark; with an explicit
    schema the header is skipped, and the mark is stripped from the first
    field in case a header-less file carries it.
    """
    from pyspark.sql import functions as F

    df = (spark.read.option("header", True).option("encoding", "UTF-8")
          .option("enforceSchema", True).option("multiLine", True).schema(schema).csv(path))
    first = df.columns[0]
    if isinstance(df.schema[first].dataType, T.StringType):
        df = df.withColumn(first, F.regexp_replace(F.col(first), "^\ufeff", ""))
    return df
