"""Where jobs write their result tables."""

from __future__ import annotations

import hashlib
import os
import uuid
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from qualnet.session import output_root
from qualnet.sources.store import RunFolder


def _results(spark: SparkSession, folder: str) -> str:
    """The folder for results from one input folder, so that different inputs never mix their tables."""
    key = os.path.basename(folder.rstrip("/")) or "input"
    digest = hashlib.sha1(folder.rstrip("/").encode()).hexdigest()[:10]
    return f"{output_root(spark)}/{key}-{digest}"


def new_run(spark: SparkSession, folder: str, job: str) -> RunFolder:
    """A new folder for the tables of one run of ``job``, named after the job and the time."""
    return RunFolder(spark, f"{_results(spark, folder)}/{job}-{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}")


def lasting_table(spark: SparkSession, folder: str, name: str) -> str:
    """The path of a table that all runs over an input folder add to."""
    return f"{_results(spark, folder)}/{name}"
