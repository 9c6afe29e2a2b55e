"""Queries without a reference SQL, checked against brute-force Python or a round trip."""

import statistics

import pytest
from pyspark.sql import functions as F

from qualnet.functions.stats import MAD_SCALE
from qualnet.functions.tdist import t_quantile, t_quantile_col
from qualnet.operators import anomaly, concepts, masking, missing_visit, reports, unmapped
from qualnet.operators.facts import fact_profile
from qualnet.sources.tables import TableFolder


def brute_outliers(rows, p=0.9):
    """(group, site) -> (lower, upper, flag) by the rule centre +/- t(p, n-1) x scaled MAD."""
    out = {}
    for g in {r[0] for r in rows}:
        members = [r for r in rows if r[0] == g]
        xs = [r[2] for r in members if r[3] == "yes" and r[2] is not None]
        n = len(xs)
        lo = hi = None
        if n > 1:
            mean, med = statistics.fmean(xs), statistics.median(xs)
            mad = MAD_SCALE * statistics.median([abs(x - med) for x in xs])
            t = t_quantile(p, n - 1)
            lo, hi = mean - t * mad, mean + t * mad
        for grp, site, v, elig in members:
            if elig != "yes":
                out[(grp, site)] = (None, None, "no outlier in group")
                continue
            outside = v is not None and lo is not None and (v < lo or v > hi)
            out[(grp, site)] = (lo, hi, "outlier" if outside else "not outlier")
    return out


def test_outlier_flags_match_brute_force(spark):
    # Made-up values: a wide group with one far point, ties, a NULL value, ineligible
    # rows, a group of one eligible site and a group with no eligible site.
    rows = [("a", f"s{i}", v, "yes") for i, v in enumerate([0.10, 0.11, 0.12, 0.12, 0.13, 0.95, 0.09])]
    rows += [("a", "s7", None, "yes"), ("a", "s8", 0.5, "no"),
             ("b", "s0", 0.3, "yes"), ("b", "s1", 0.7, "no"),
             ("c", "s0", 0.2, "no"), ("c", "s1", 0.9, "no")]
    rows += [("d", f"s{i}", (i * 37 % 400) / 1000, "yes") for i in range(400)]
    df = spark.createDataFrame(rows, "grp string, site string, x double, analysis_eligible string")
    got = {(r.grp, r.site): (r.lower_tail, r.upper_tail, r.anomaly_yn)
           for r in anomaly.detect_outliers(df, "x", "grp").collect()}
    want = brute_outliers(rows)
    assert got.keys() == want.keys()
    for k, (lo, hi, flag) in want.items():
        assert got[k][2] == flag, k
        for g, w in zip(got[k][:2], (lo, hi)):
            assert (g is None and w is None) or g == pytest.approx(w, rel=1e-9), k
    assert got[("a", "s5")][2] == "outlier"


def test_trend_of_recurring_issues(spark):
    # Made-up issues: one improved, one worse, one unchanged, one new, and one recurring under two thresholds.
    now = [("s1", "a_rows", "gt", 0.20), ("s2", "a_rows", "gt", 0.40), ("s3", "b_rows", "lt", 0.301),
           ("s4", "a_rows", "gt", 0.25), ("s5", "b_rows", "lt", 0.10)]
    before = [("s1", "a_rows", "gt", 0.1, 0.30), ("s1", "a_rows", "gt", 0.1, 0.30), ("s2", "a_rows", "gt", 0.1, 0.20),
              ("s3", "b_rows", "lt", 0.5, 0.30), ("s5", "b_rows", "lt", 0.4, 0.20), ("s5", "b_rows", "lt", 0.5, 0.05),
              ("s4", "b_rows", "lt", 0.5, 0.05)]
    issues = spark.createDataFrame(now, "site string, check_name_app string, threshold_operator string, value_output double")
    previous = spark.createDataFrame(before, "site string, check_name_app string, threshold_operator string, "
                                             "threshold double, value_output double")
    got = sorted((r.site, r.status, r.trend) for r in reports.new_or_recurring(issues, previous).collect())
    assert got == [("s1", "recurring", "improved"), ("s2", "recurring", "worse"), ("s3", "recurring", "unchanged"),
                   ("s4", "new", None), ("s5", "recurring", "worse")]


def test_candidate_vocabularies_match_brute_force(spark):
    import re
    # Made-up code-list descriptions, including odd spacing and brackets.
    rows = [("l1", "Asthma codes (ICD10CM)"), ("l1", "More asthma (SNOMED)  "), ("l2", "Drugs (RxNorm) x"),
            ("l3", "No vocabulary"), ("l4", "Nested ((LOINC))"), ("l5", None), ("l6", "Two words (ICD 10)"),
            ("l1", "Asthma codes (ICD10CM)")]
    df = spark.createDataFrame(rows, "list_name string, description string")
    got = sorted(tuple(r) for r in concepts.candidate_vocabularies(df).collect())
    want = set()
    for name, desc in rows:
        m = re.search(r"\(([^()\s]+)\)\s*$", desc or "")
        if m:
            want.add((name, m.group(1)))
            if m.group(1) == "ICD10CM":
                want.add((name, "ICD10"))
    assert got == sorted(want)


def same_rows(a, b, places=9):
    """Equal as multisets, doubles compared after rounding.

    Sums and means of doubles depend on the order rows arrive in after a
    shuffle, so two runs may differ in the last bits.
    """
    def norm(df):
        return df.select(*[F.round(c, places).alias(c) if t in ("double", "float") else F.col(c)
                           for c, t in df.dtypes])
    a, b = norm(a), norm(b.select(*a.columns))
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_fact_profile_gives_the_direct_counts(spark, data_root, folder):
    facts = TableFolder(spark, f"{data_root}/{folder}")["condition_facts"]
    profile = fact_profile(facts)
    assert same_rows(unmapped.uc_by_year_from_facts(facts, "v59"),
                     unmapped.uc_by_year_from_profile(profile, "v59"))
    assert same_rows(missing_visit.missing_visit_from_facts(facts),
                     missing_visit.missing_visit_from_profile(profile))


@pytest.mark.parametrize("p", [0.05, 0.9, 0.999])
def test_quantile_column_matches_function(spark, p):
    sizes = [0, 1, 2, 9, 256, 257, 300, 5000]
    got = {r.n: r.t for r in spark.createDataFrame([(n,) for n in sizes] + [(None,)], "n long").select("n", t_quantile_col(p, F.col("n")).alias("t")).collect()}
    assert got[0] is None and got[None] is None
    assert all(got[n] == pytest.approx(t_quantile(p, n), rel=1e-8) for n in sizes[1:])


def test_plot_values_are_clipped_to_what_is_no_outlier(spark):
    # Made-up flags: the outliers take the nearest value that is none, a total its check's bounds, and others stay.
    site = [("a", "c", "rows", -5.0, 0.0, 1.0, "outlier"), ("b", "c", "rows", 0.2, 0.0, 1.0, "not outlier"),
            ("d", "c", "rows", 0.7, 0.0, 1.0, "not outlier"), ("e", "c", "rows", 9.0, 0.0, 1.0, "outlier")]
    columns = "site string, check_name string, application string, prop_total_change double, lower_tail double, upper_tail double, anomaly_yn string"
    flagged = spark.createDataFrame(site, columns)
    totals = spark.createDataFrame([("total", "c", "rows", 3.0, None, None, None), ("total", "other", "rows", 3.0, None, None, None)], columns)
    got = {(r.site, r.check_name): r.plot_prop for r in anomaly.clip_outliers_for_plot(flagged, totals).collect()}
    assert got == {("a", "c"): 0.2, ("b", "c"): 0.2, ("d", "c"): 0.7, ("e", "c"): 0.7, ("total", "c"): 0.7}


def test_tables_to_mask_are_those_with_sites(spark):
    frames = {name: spark.createDataFrame([], schema) for name, schema in (
        ("uc_output_pp", "site string"), ("bmc_conceptset", "site string"), ("review_pp", "site string"), ("network_pp", "n int"))}
    assert masking.site_tables(frames) == ["uc_output_pp"]
