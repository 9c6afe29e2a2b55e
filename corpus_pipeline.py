"""From raw documents to a training mix: five stages, each on all that the one before it kept.

    spark-submit corpus_pipeline.py FOLDER

runs them over FOLDER/documents.parquet (with labels and benchmark beside it)
and prints where the mix was written.
"""

from __future__ import annotations

import sys
import uuid

from pyspark.sql import DataFrame, SparkSession

from qualnet.llm.decontamination import without_contaminated
from qualnet.llm.mixing import mixed
from qualnet.llm.near_duplicates import without_near_duplicates
from qualnet.llm.quality import without_low_quality
from qualnet.llm.queries import QUALITY_FOLDS, held_out
from qualnet.llm.repeated_passages import without_repeated_passages
from qualnet.session import build_session, output_root


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier rejects go."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return without_low_quality(docs, labels, ~held_out(QUALITY_FOLDS))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates stays."""
    return without_near_duplicates(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Passages that another document repeats are cut out."""
    return without_repeated_passages(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with passages of the benchmark go."""
    return without_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Sources are mixed to their target weights."""
    return mixed(docs)


STAGES = [
    ("quality", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents; each is written and read again by the next."""
    root = f"{output_root(spark)}/corpus-{uuid.uuid4().hex[:12]}"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{root}/{name}")
        docs = spark.read.parquet(f"{root}/{name}")
    return docs


if __name__ == "__main__":
    print(run(build_session(), sys.argv[1]).inputFiles()[0].rpartition("/")[0])
