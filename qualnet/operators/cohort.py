"""Cohort utilities: de-identification, site attachment, lookback windows, validation.

Fact tables are the large inputs. Joins with the person table shuffle on
person_id; adaptive execution splits a person (or site) holding a large
share of rows across tasks. Aggregates combine on the map side before any
shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from qualnet.functions.sequence import dense_sequence
from qualnet.operators.facts import utc_date


def distinct_count(df: DataFrame, col: str) -> DataFrame:
    """One row ``n``: distinct values of ``col``, a NULL counting as one value."""
    return df.agg((F.count_distinct(col) + F.coalesce(F.max(F.col(col).isNull().cast("int")), F.lit(0))).cast("bigint").alias("n"))


def crosswalk(ids: DataFrame, id_col: str, seq_col: str) -> DataFrame:
    """Each distinct id with its 1..n rank in ascending id order."""
    distinct = ids.select(id_col).filter(F.col(id_col).isNotNull()).distinct()
    return dense_sequence(distinct, [id_col], name=seq_col).select(id_col, F.col(seq_col).cast("bigint"))


def replace_id(data: DataFrame, id_col: str, xwalk: DataFrame, seq_col: str,
               replace: bool = True) -> DataFrame:
    """Swap (or add) an id through a crosswalk, left join: an unknown id gives NULL."""
    out = data.join(xwalk, id_col, "left")
    if not replace:
        return out
    cols = [F.col(seq_col).alias(id_col) if c == id_col else F.col(c) for c in data.columns]
    return out.select(*cols)


def dates_to_ages(cohort: DataFrame, person: DataFrame, birth_col: str = "birth_datetime",
                  keep: Sequence[str] = ()) -> DataFrame:
    """Every ``*_date`` column becomes ``*_age``: days since the birth date.

    Inner join on person_id; date, datetime and timestamp columns are
    dropped afterwards. Ages may be negative; NULL dates give NULL ages.
    ``keep`` names columns of ``person`` to add.
    """
    p = person.select("person_id", utc_date(birth_col).alias("_birth"), *keep)
    j = cohort.join(p, "person_id")
    cols = []
    for f in cohort.schema.fields:
        name, dtype = f.name, f.dataType
        if name.endswith("_date"):
            cols.append(F.datediff(F.col(name), F.col("_birth")).cast("int").alias(name[:-5] + "_age"))
        elif name.endswith(("_datetime", "_time")) or isinstance(dtype, (T.DateType, T.TimestampType,
                                                                          T.TimestampNTZType)):
            continue
        else:
            cols.append(F.col(name))
    return j.select(*cols, *keep)


def scrub(cohort: DataFrame, person: DataFrame) -> DataFrame:
    """Ages instead of dates, and each person's 1..n rank in id order instead of the id.

    Persons are numbered first, so the cohort is joined once, by plain shuffles.
    """
    known = person.select("person_id", "birth_datetime").filter("person_id IS NOT NULL").distinct()
    aged = dates_to_ages(cohort, dense_sequence(known, ["person_id"], "_number"), keep=["_number"])
    return aged.withColumn("person_id", F.col("_number")).drop("_number")


def add_site(facts: DataFrame, person: DataFrame, name: str = "person_site") -> DataFrame:
    """Attach the person's site by person_id (left join)."""
    p = person.select("person_id", F.col("site").alias(name))
    return facts.drop("site").join(p, "person_id", "left")


def lookback_facts(facts: DataFrame, index: DataFrame, lookback: int, date_col: str,
                   index_col: str = "index_date") -> DataFrame:
    """Facts within ``lookback`` days on or before each person's index date."""
    j = facts.join(index.select("person_id", index_col), "person_id")
    gap = F.datediff(F.col(index_col), F.col(date_col))
    return j.filter(gap.between(0, lookback))


def latest_date_index(facts: DataFrame, date_col: str, index_col: str = "index_date") -> DataFrame:
    """Index date per person: the latest fact date (map-side combined max)."""
    return facts.groupBy("person_id").agg(F.max(date_col).alias(index_col))


def checked_facts(facts: DataFrame, person: DataFrame) -> DataFrame:
    """Distinct fact rows with the ``reason`` why a row is bad, NULL for good ones.

    Rows sharing an occurrence id are exact copies, so de-duplication keys
    on the id alone. Bad: end before start, unknown person, or start before
    the birth date. A NULL never makes a row bad.
    """
    p = person.select(F.col("person_id").alias("_pid"), utc_date("birth_datetime").alias("_birth"))
    rows = facts.dropDuplicates(["condition_occurrence_id"])
    reason = (F.when(F.col("condition_end_date") < F.col("condition_start_date"), F.lit("end before start"))
              .when(F.col("person_id").isNotNull() & F.col("_pid").isNull(), F.lit("unknown person"))
              .when(F.col("condition_start_date") < F.col("_birth"), F.lit("start before birth")))
    return rows.join(p, rows["person_id"] == F.col("_pid"), "left").withColumn("reason", reason).drop("_pid", "_birth")


def suppress(c, low: int = 1, high: int = 10):
    """NULL for small cells (low..high), the count otherwise."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(col.between(low, high), F.lit(None)).otherwise(col)
