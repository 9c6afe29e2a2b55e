"""What persons had before their visits, how many were active in a period, and which conditions they share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from qualnet.functions.nulls import ratio_or_zero
from qualnet.operators.facts import distinct_facts, grouping_tasks

#: Days of a time bucket in the join of visits with earlier facts.
BUCKET_DAYS = 92
#: A sketch has 2 ** SKETCH_SIZE registers: a relative standard error of about 1.2 %.
SKETCH_SIZE = 13


def _bucket(date: Column, days: int) -> Column:
    return F.floor(F.unix_date(date) / days)


def visit_history(facts: DataFrame, lookback: int = 365, bucket_days: int = BUCKET_DAYS) -> DataFrame:
    """For each visit, the person's other facts of up to ``lookback`` days before it, that day included.

    Returns person_id, visit_occurrence_id, visit_date (its first fact),
    prior_facts, prior_concepts (distinct mapped ones) and days_since_last.
    Visits without prior facts have a row too; facts sharing an occurrence id count once.

    Visits meet facts by person and time bucket: a visit asks in the few buckets
    that its window touches, not among all the person's facts. A person with very
    many facts is so spread over as many join keys as there are buckets, and facts
    alike in day, visit and concept travel as one row.
    """
    days = distinct_facts(facts, ["person_id", "visit_occurrence_id", "condition_concept_id", "condition_start_date"]) \
        .groupBy("person_id", "visit_occurrence_id", "condition_concept_id", "condition_start_date").agg(F.count("*").alias("n"))
    visits = (facts.filter("visit_occurrence_id IS NOT NULL").groupBy("person_id", "visit_occurrence_id")
              .agg(F.min("condition_start_date").alias("visit_date")))
    date = F.col("visit_date")
    asking = visits.withColumn("bucket", F.explode(F.sequence(_bucket(F.date_sub(date, lookback), bucket_days), _bucket(date, bucket_days))))
    earlier = days.select("person_id", F.col("visit_occurrence_id").alias("other_visit"), "condition_concept_id", "condition_start_date", "n",
                          _bucket(F.col("condition_start_date"), bucket_days).alias("bucket"))
    gap = F.datediff("visit_date", "condition_start_date")
    found = (asking.join(earlier, ["person_id", "bucket"]).filter(gap.between(0, lookback))
             .filter(~F.col("visit_occurrence_id").eqNullSafe(F.col("other_visit")))
             # First per concept, so that counting distinct ones needs no list of them.
             .groupBy("person_id", "visit_occurrence_id", "condition_concept_id").agg(F.sum("n").alias("n"), F.min(gap).alias("gap"))
             .groupBy("person_id", "visit_occurrence_id")
             .agg(F.sum("n").alias("n"), F.count_if(F.col("condition_concept_id") != 0).alias("concepts"), F.min("gap").alias("gap")))
    return visits.join(found, ["person_id", "visit_occurrence_id"], "left").select(
        "person_id", "visit_occurrence_id", "visit_date", F.coalesce("n", F.lit(0)).cast("long").alias("prior_facts"),
        F.coalesce("concepts", F.lit(0)).cast("long").alias("prior_concepts"), F.col("gap").cast("int").alias("days_since_last"))


def monthly_person_sketches(facts: DataFrame, size: int = SKETCH_SIZE) -> DataFrame:
    """One mergeable sketch of the persons with facts per site and month: site, month_end, persons."""
    return facts.groupBy("site", F.last_day("condition_start_date").alias("month_end")).agg(
        F.hll_sketch_agg("person_id", F.lit(size)).alias("persons"))


def active_persons(sketches: DataFrame, months: int = 12, total_label: str = "total") -> DataFrame:
    """Approximate persons of the last ``months`` months and of all months so far, per site and for the network.

    Answered from :func:`monthly_person_sketches` alone: a period is the union
    of its months' sketches. There is a row for every month from a site's first
    to its last, also if nothing happened in it.
    """
    network = sketches.groupBy("month_end").agg(F.hll_union_agg("persons").alias("persons")).withColumn("site", F.lit(total_label))
    both = sketches.unionByName(network)
    spans = both.groupBy("site").agg(F.min("month_end").alias("first"), F.max("month_end").alias("last"))
    steps = F.sequence(F.trunc("first", "month"), F.trunc("last", "month"), F.expr("interval 1 month"))
    calendar = spans.select("site", F.explode(steps).alias("month")).select("site", F.last_day("month").alias("month_end"))
    number = F.year("month_end") * 12 + F.month("month_end")
    by_month = Window.partitionBy("site").orderBy("number")
    rows = calendar.join(both, ["site", "month_end"], "left").withColumn("number", number)

    def persons(first: int) -> Column:
        union = F.hll_union_agg("persons").over(by_month.rangeBetween(first, 0))
        return F.coalesce(F.hll_sketch_estimate(union), F.lit(0)).cast("long")

    return rows.select("site", "month_end", persons(1 - months).alias(f"approx_persons_{months}m"),
                       persons(Window.unboundedPreceding).alias("approx_persons_to_date"))


def group_overlaps(facts: DataFrame, person: DataFrame, sets: DataFrame, groups: DataFrame, total_label: str = "total") -> DataFrame:
    """For every pair of condition groups, how many persons have either and both, per site and in the network.

    ``sets`` lists each group's concepts (codeset, concept_id), ``groups`` all
    groups (codeset), also those without a concept. Facts are read once for any
    number of groups: each person becomes the list of their groups, persons alike in
    site and list are counted, and only these few lists are taken apart into pairs.
    """
    named = sets.select("codeset", F.col("concept_id").alias("condition_concept_id")).distinct()
    lists = (facts.select("person_id", "condition_concept_id").distinct().join(named, "condition_concept_id")
             .groupBy("person_id").agg(F.sort_array(F.collect_set("codeset")).alias("groups")))
    alike = person.select("person_id", "site").join(lists, "person_id").groupBy("site", "groups").agg(F.count("*").alias("n"))
    # A group paired with itself counts its own persons.
    pairs = (alike.withColumn("cohort_1", F.explode("groups")).withColumn("cohort_2", F.explode("groups"))
             .filter("cohort_1 <= cohort_2").groupBy("site", "cohort_1", "cohort_2").agg(F.sum("n").alias("n")))
    counts = pairs.unionByName(pairs.groupBy("cohort_1", "cohort_2").agg(F.sum("n").alias("n")).withColumn("site", F.lit(total_label)))
    own = counts.filter("cohort_1 = cohort_2")
    sites = person.select("site").distinct().unionByName(person.sparkSession.createDataFrame([(total_label,)], "site string"))
    # The result is this grid: every site with every pair of groups, both from short lists.
    first, second = (groups.select(F.col("codeset").alias(c)).distinct() for c in ("cohort_1", "cohort_2"))
    grid = first.join(second, F.col("cohort_1") < F.col("cohort_2")).crossJoin(sites)
    joined = grid.join(counts.withColumnRenamed("n", "both"), ["site", "cohort_1", "cohort_2"], "left")
    for c in ("cohort_1", "cohort_2"):
        joined = joined.join(own.select("site", F.col("cohort_1").alias(c), F.col("n").alias(f"{c}_pts")), ["site", c], "left")
    joined = joined.fillna(0, ["both", "cohort_1_pts", "cohort_2_pts"])
    return joined.select("site", "cohort_1", "cohort_2", "cohort_1_pts", "cohort_2_pts", F.col("both").alias("combined_pts"),
                         ratio_or_zero("both", F.expr("cohort_1_pts + cohort_2_pts - both")).alias("prop_combined"),
                         ratio_or_zero("both", "cohort_1_pts").alias("prop_2_in_1"), ratio_or_zero("both", "cohort_2_pts").alias("prop_1_in_2"))


def condition_eras(facts: DataFrame, gap_days: int = 30) -> DataFrame:
    """Spans of time in which a person had a condition without a break of more than ``gap_days``.

    Facts sharing an occurrence id count once, unmapped ones are left out. A fact
    without an end, or with one before its start, lasts a day. Returns person_id,
    condition_concept_id, condition_era_start_date, condition_era_end_date and
    condition_occurrence_count.
    """
    key = ["person_id", "condition_concept_id"]
    start, end = F.col("condition_start_date"), F.col("condition_end_date")
    tasks = grouping_tasks(facts)
    spans = (distinct_facts(facts.filter("condition_concept_id != 0"), [*key, start.alias("start"), F.greatest(start, end).alias("end")])
             # Facts that start on one day are one span: there are at most as many as days.
             .repartition(tasks, *key, "start").groupBy(*key, "start").agg(F.max("end").alias("end"), F.count("*").alias("n"))
             .repartition(tasks, *key))
    in_order = Window.partitionBy(*key).orderBy("start")
    reached = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    new = F.coalesce(F.datediff("start", reached) > gap_days, F.lit(True)).cast("int")
    return (spans.withColumn("new", new).withColumn("era", F.sum("new").over(in_order)).groupBy(*key, "era")
            .agg(F.min("start").alias("condition_era_start_date"), F.max("end").alias("condition_era_end_date"),
                 F.sum("n").alias("condition_occurrence_count")).drop("era"))
