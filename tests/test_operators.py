"""Edge cases of the operators on small hand-built rows."""

import datetime as dt
import os
import random
import tempfile

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from qualnet.functions.nulls import na_sum, ratio, round_half
from qualnet.functions.sequence import dense_sequence
from qualnet.functions.tdist import t_quantile, t_quantile_col
from qualnet.functions.text import remove_first
from qualnet.operators import anomaly, cohort, concordance, cycle_change, masking
from qualnet.sources.store import RunFolder, append_distinct, read_lasting
from qualnet.streaming import monthly_counts_stream, newest_result, start_monthly_counts

D = dt.date


def test_na_sum_and_ratio(spark):
    df = spark.createDataFrame([("a", 1), ("a", None), ("b", 2), ("b", 3)], "k string, v long")
    got = {r.k: r.s for r in df.groupBy("k").agg(na_sum("v").alias("s")).collect()}
    assert got == {"a": None, "b": 5}
    r = spark.createDataFrame([(1, 0), (1, 4), (None, 2)], "n long, d long").select(ratio("n", "d").alias("x"))
    assert [x.x for x in r.collect()] == [None, 0.25, None]


def test_round_half_away_from_zero_on_decimal_value(spark):
    df = spark.createDataFrame([(0.285,), (-0.125,), (0.125,), (-0.26249999999999996,)], "x double")
    got = [r.y for r in df.select(round_half("x", 2).alias("y")).collect()]
    assert got == [0.29, -0.13, 0.13, -0.26]


def test_remove_first_only_the_earliest(spark):
    df = spark.createDataFrame([("visits_with_labs_visits",), ("labs_visits",), ("x_visits_with_y",), ("labs",)],
                               "d string")
    got = [r.n for r in df.select(remove_first("d", "visits_with_", "_visits").alias("n")).collect()]
    assert got == ["labs_visits", "labs", "x_with_y", "labs"]


def test_t_quantiles_match_printed_tables():
    assert round(t_quantile(0.9, 10), 3) == 1.372
    assert round(t_quantile(0.95, 4), 3) == 2.132
    assert round(t_quantile(0.975, 1), 3) == 12.706


def test_t_quantile_column_covers_all_sizes(spark):
    df = spark.createDataFrame([(0,), (1,), (30,), (200,), (201,), (1_000_000,), (None,)], "df int")
    got = [r.q for r in df.select(t_quantile_col(0.9, F.col("df")).alias("q")).collect()]
    # Printed tables: 3.078 for 1, 1.310 for 30, 1.286 for 200 and the normal quantile 1.2816 in the limit.
    assert got[0] is None and got[-1] is None
    assert [round(x, 3) for x in got[1:-1]] == [3.078, 1.310, 1.286, 1.286, 1.282]
    assert got[3] > got[4] > got[5]


def test_dense_sequence_equals_rank(spark):
    ids = random.Random(7).sample(range(10**9), 2000)
    df = spark.createDataFrame([(i,) for i in ids], "id long").repartition(5)
    got = {r.id: r.seq for r in dense_sequence(df, ["id"], partitions=7).collect()}
    assert got == {i: k + 1 for k, i in enumerate(sorted(ids))}


def test_cycle_change_missing_versions_and_repeats(spark):
    rows = [
        ("s1", "d", "c", "dc", "v58", 10, 5), ("s1", "d", "c", "dc", "v59", 12, None),
        ("s1", "d", "c", "dc", "v59", 12, None),            # exact repeat counts once
        ("s2", "d", "c", "dc", "v58", 0, 0), ("s2", "d", "c", "dc", "v59", 7, 3),
        ("s3", "d", "c", "dc", "v56", 4, 4),                # only another version
    ]
    dc = spark.createDataFrame(rows, "site string, domain string, check_name string, check_type string, "
                                     "database_version string, total_ct long, total_pt_ct long")
    out = {(r.site, r.application): r for r in cycle_change.cycle_change(dc, "v58", "v59").collect()}
    assert out[("s1", "rows")].prop_total_change == 0.2
    assert out[("s1", "person")].total_ct_v59 is None and out[("s1", "person")].prop_total_change == 0.0
    assert out[("s2", "rows")].prop_total_change == 0.0           # previous 0
    assert out[("s3", "rows")].total_ct_v58 is None
    assert out[("total", "rows")].total_ct_v58 is None             # s3 lacks v58
    assert out[("total", "rows")].check_name_app == "c_rows"


def _thr_frames(spark):
    defaults = spark.createDataFrame(
        [("uc", "uc_a_rows", "uc_a", 0.6, "gt", "v59", "default"),
         ("uc", "uc_b_rows", "uc_b", 0.6, "gt", "v59", "default"),
         ("dc", "dc_a_rows", "dc_a", -0.05, "lt", "v59", "default")],
        "check_type string, check_name_app string, check_name string, threshold double, "
        "threshold_operator string, database_version string, site string")
    # Review rows are made up for the test: a lenient and a strict new value,
    # unparsable text, and a stop-flagging decision.
    review = spark.createDataFrame(
        [("s1", "uc_a", "uc_a_rows", " 0.9 ", "greater than", "Continue flagging with new threshold", "v58", "netqa"),
         ("s2", "uc_a", "uc_a_rows", "0.1", "greater than", "Continue flagging with new threshold", "v58", "netqa"),
         ("s3", "uc_a", "uc_a_rows", "n/a", "greater than", "Continue flagging with new threshold", "v58", "netqa"),
         ("s1", "dc_a", "dc_a_rows", None, "less than", "Stop flagging", "v58", "netqa"),
         ("s2", "dc_a", "dc_a_rows", None, "Less Than", "Stop flagging", "v58", "netqa")],
        "site string, check_name string, check_name_app string, newthreshold string, threshop string, "
        "finalflag string, version string, app string")
    history = spark.createDataFrame(
        [("s4", "uc", "uc_a", "uc_a_rows", "gt", 0.7, "v59", 3), ("s4", "uc", "uc_a", "uc_a_rows", "gt", 0.8, "v100", 3),
         ("s5", "uc", "uc_a", "uc_a_rows", "gt", 0.75, "v58", 3), ("s5", "uc", "uc_a", "uc_a_rows", "gt", 0.85, "v58", 3)],
        "site string, check_type string, check_name string, check_name_app string, threshold_operator string, "
        "threshold double, database_version string, rc_finalflag int")
    sites = spark.createDataFrame([(s,) for s in ("s1", "s2", "s3", "s4", "s5")], "site string")
    return defaults, review, history, sites


def test_lookback_bounds_are_inclusive(spark):
    facts = spark.createDataFrame(
        [(1, 7, D(2020, 12, 31)), (2, 7, D(2020, 1, 1)), (3, 7, D(2019, 12, 31)), (4, 7, D(2021, 1, 1))],
        "condition_occurrence_id long, person_id long, condition_start_date date")
    index = spark.createDataFrame([(7, D(2020, 12, 31))], "person_id long, index_date date")
    got = sorted(r.condition_occurrence_id for r in cohort.lookback_facts(facts, index, 365, "condition_start_date").collect())
    assert got == [1, 2]          # 0 and 365 days before; 366 days before and after the index are out


def test_checked_facts_reasons_and_nulls(spark):
    facts = spark.createDataFrame(
        [(1, 1, D(2020, 1, 5), D(2020, 1, 1)), (2, 9, D(2020, 1, 1), None), (3, 1, D(1999, 1, 1), None),
         (4, 1, D(2020, 1, 1), None), (4, 1, D(2020, 1, 1), None), (2, 9, D(2020, 1, 1), None),
         (2, 9, D(2020, 1, 1), None), (5, None, D(2020, 1, 1), None)],
        "condition_occurrence_id long, person_id long, condition_start_date date, condition_end_date date")
    person = spark.createDataFrame([(1, dt.datetime(2000, 1, 1, 23, 0))], "person_id long, birth_datetime timestamp")
    checked = cohort.checked_facts(facts, person)
    good, bad = checked.filter("reason IS NULL"), checked.filter("reason IS NOT NULL")
    assert sorted(r.condition_occurrence_id for r in good.collect()) == [4, 5]
    assert sorted((r.condition_occurrence_id, r.reason) for r in bad.collect()) == [
        (1, "end before start"), (2, "unknown person"), (3, "start before birth")]


def test_site_mask_is_a_bijection(spark):
    sites = spark.createDataFrame([(f"site_{i}",) for i in range(23)] + [("site_1",), (None,)], "site string")
    mask = masking.site_mask(sites, seed=11).collect()
    assert sorted(r.sitenum for r in mask) == list(range(1, 24))
    assert len({r.site for r in mask}) == 23
    assert all(r.site_anon == f"site {r.sitenum}" for r in mask)


def test_concordance_shares_add_up(spark):
    rows = [("s1", c, v) for c, v in (("cohort_1", 10), ("cohort_2", 6), ("combined", 4))] + \
           [("s2", c, 0) for c in ("cohort_1", "cohort_2", "combined")]
    df = spark.createDataFrame(rows, "site string, cohort string, value long").select(
        "site", F.lit("dcon").alias("check_type"), F.lit("v59").alias("database_version"),
        F.lit("dcon_x").alias("check_name"), F.lit("x").alias("check_desc"), "cohort", "value")
    got = {(r.site, r.cohort): r.prop for r in concordance.concordance(df).collect()}
    assert got[("s1", "cohort_1_only")] + got[("s1", "cohort_2_only")] + got[("s1", "combined")] == pytest.approx(1.0)
    assert got[("s1", "cohort_1_in_2")] == pytest.approx(4 / 6)
    assert got[("s2", "combined")] == 0.0
    assert got[("total", "combined")] == pytest.approx(4 / 12)


def test_complete_sites_zero_fills(spark):
    df = spark.createDataFrame([("a", "g1", 0.5), ("b", "g2", 0.2), ("a", "g2", None)],
                               "site string, grp string, x double")
    out = {(r.site, r.grp): r.x for r in anomaly.complete_sites(df, ["grp"]).collect()}
    assert out == {("a", "g1"): 0.5, ("a", "g2"): 0.0, ("b", "g1"): 0.0, ("b", "g2"): 0.2}


def test_appending_writes_only_new_rows(spark):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/t"
    a = spark.createDataFrame([(1, None), (2, "x"), (2, "x")], "k int, v string")
    assert sorted(append_distinct(a, path).collect(), key=repr) == [(1, None), (2, "x")]
    files = set(os.listdir(path))
    assert append_distinct(a, path).count() == 2
    assert set(os.listdir(path)) == files
    wider = spark.createDataFrame([(5, 1), (None, 2)], "w int, k int")
    want = [(1, None, None), (2, "x", None), (1, None, 5), (2, None, None)]
    for _ in range(2):
        assert sorted(append_distinct(wider, path).collect(), key=repr) == sorted(want, key=repr)
    # Rows of the first kind are still known once there are more columns.
    assert append_distinct(a, path).count() == 4
    assert files < set(os.listdir(path))


def test_a_lasting_table_starts_with_its_initial_rows(spark):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp")  # there, but without a table
    assert read_lasting(spark, path) is None and read_lasting(spark, f"{path}/none") is None
    a = spark.createDataFrame([(1,), (2,)], "k int")
    assert append_distinct(a.limit(0), f"{path}/t", initial=a).count() == 2
    assert append_distinct(a.limit(0), f"{path}/empty").count() == 0
    assert append_distinct(a, f"{path}/empty", initial=a).count() == 2


def test_a_run_writes_each_table_once(spark):
    run = RunFolder(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/run")
    a = spark.createDataFrame([(1, "x"), (2, None)], "k int, v string")
    written = run.write_many({"one": a, "none": lambda: a.limit(0)}, parallelism=2)
    assert {n: df.count() for n, df in written.items()} == {"one": 2, "none": 0}
    with pytest.raises(AnalysisException):
        run.write("one", a)
    parted = run.write("parted", a, by=["k"])
    assert parted.columns == ["k", "v"] and sorted(parted.collect()) == sorted(a.collect())
    assert run.write("parted_empty", a.limit(0), by=["k"]).count() == 0
    assert run.write_many({}) == {}


def test_stream_restart_neither_loses_nor_double_counts(spark):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    schema = ("condition_occurrence_id long, person_id long, site string, condition_concept_id long, "
              "condition_source_value string, condition_start_date date, condition_end_date date, "
              "visit_occurrence_id long, condition_type string, loaded_at timestamp")

    def batch(rows):
        return spark.createDataFrame(
            [(i, p, s, 1, None, d, None, None, "t", dt.datetime(2021, 1, 1)) for i, p, s, d in rows], schema)

    first = [(1, 10, "a", D(2020, 1, 3)), (2, 10, "a", D(2020, 1, 9)), (2, 10, "a", D(2020, 1, 9)),
             (3, 11, "b", D(2020, 2, 1))]
    late = [(4, 12, "a", D(2020, 1, 20)), (2, 10, "a", D(2020, 1, 9)), (5, 10, "b", D(2020, 2, 2))]
    batch(first).write.parquet(f"{base}/src/load_1")
    start_monthly_counts(spark, f"{base}/src/*", f"{base}/ckpt", f"{base}/out").awaitTermination()
    batch(late).write.parquet(f"{base}/src/load_2")
    start_monthly_counts(spark, f"{base}/src/*", f"{base}/ckpt", f"{base}/out").awaitTermination()
    got = sorted((r.site, r.month_end, r.row_cts, r.row_pts) for r in newest_result(spark, f"{base}/out").collect())
    expected = sorted((r.site, r.month_end, r.row_cts, r.row_pts) for r in
                      monthly_counts_stream(batch(first + late)).collect())
    assert got == expected == [("a", D(2020, 1, 31), 3, 2), ("b", D(2020, 2, 29), 2, 2)]
