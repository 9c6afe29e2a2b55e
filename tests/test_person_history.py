"""Jobs on persons' histories and the concept hierarchy, against plain Python."""

import datetime as dt
from collections import defaultdict

import pytest

from qualnet.operators import facts
from qualnet.operators.facts_over_time import monthly_counts_from_facts
from qualnet.operators.hierarchy import ancestor_closure
from qualnet.operators.person_history import condition_eras, visit_history
from qualnet.plans import persons
from qualnet.sources.tables import TableFolder


def reach(links):
    """Fewest links from each node to every node above it, by breadth-first search."""
    above = defaultdict(set)
    for up, down in links:
        above[down].add(up)
    found = {}
    for start in {x for link in links for x in link}:
        level, seen, now = 0, {start}, {start}
        while now:
            found |= {(up, start): level for up in now}
            now = {up for x in now for up in above[x]} - seen
            seen |= now
            level += 1
    return found


def test_closure_of_chain_cycle_and_shortcuts(spark):
    chain = [(i, i + 1) for i in range(50)]
    others = [(0, 30), (10, 45), (100, 101), (101, 102), (102, 100), (7, 7), (200, 100), (50, 300), (3, 300)]
    closure = ancestor_closure(spark.createDataFrame(chain + others + chain[:5], "ancestor_concept_id long, descendant_concept_id long"))
    got = [(tuple(r)[:2], r.levels) for r in closure.collect()]
    want = {pair: n for pair, n in reach(chain + others).items() if n}
    assert len(got) == len(want) and dict(got) == want


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_ancestor_table_matches_search(spark, data_root, folder):
    concepts = [r for r in TableFolder(spark, f"{data_root}/{folder}")["concept"].collect() if r.standard_concept == "S"]
    named = defaultdict(set)
    for c in concepts:
        named[c.vocabulary_id, c.concept_code].add(c.concept_id)
    links = [(up, c.concept_id) for c in concepts for r in c.relationships or [] if r and r.relationship_id == "Is a" and r.invalid_reason is None
             for up in named[r.vocabulary_id, r.concept_code]]
    want = reach(links) | {(c.concept_id, c.concept_id): 0 for c in concepts}
    got = [(tuple(r)[:2], r.min_levels_of_separation) for r in persons.concept_ancestor_build(spark, f"{data_root}/{folder}").collect()]
    assert len(got) == len(want) and dict(got) == want


def test_history_joins_by_time_bucket(spark, data_root, capsys):
    facts = TableFolder(spark, f"{data_root}/sf0.001")["condition_facts"]
    visit_history(facts).explain()
    assert any("Join" in line and "bucket" in line for line in capsys.readouterr().out.splitlines())
    wide, narrow = (sorted(map(tuple, visit_history(facts, bucket_days=days).select("person_id", "visit_occurrence_id", "prior_facts").collect()))
                    for days in (7, 4000))
    assert wide == narrow


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_active_persons_are_near_exact(spark, data_root, folder):
    facts = {(r.site, r.person_id, r.condition_start_date) for r in TableFolder(spark, f"{data_root}/{folder}")["condition_facts"]
             .select("site", "person_id", "condition_start_date").collect()}
    seen = defaultdict(lambda: defaultdict(set))
    for site, person, day in facts:
        for place in (site, "total"):
            seen[place][day.year * 12 + day.month - 1].add(person)
    rows = persons.active_persons_by_period(spark, f"{data_root}/{folder}").collect()
    assert len(rows) == sum(max(months) - min(months) + 1 for months in seen.values())
    for r in rows:
        now = r.month_end.year * 12 + r.month_end.month - 1
        assert (r.month_end + dt.timedelta(1)).day == 1
        for got, first in ((r.approx_persons_12m, now - 11), (r.approx_persons_to_date, 0)):
            exact = len(set().union(*(p for m, p in seen[r.site].items() if first <= m <= now)))
            assert abs(got - exact) <= (2 if exact < 20 else 0.1 * exact)


def made_facts(spark, n):
    """Facts of ``n`` persons, each with one condition on two days; every row is there twice."""
    rows = spark.range(2 * n).selectExpr(
        "id AS condition_occurrence_id", f"id % {n} AS person_id", "'a' AS site", "1L AS condition_concept_id",
        f"date_add(date'2020-01-01', int(id DIV {n})) AS condition_start_date", "CAST(NULL AS date) AS condition_end_date")
    return rows.unionAll(rows)


def test_monthly_counts_group_a_bounded_number_of_facts_in_a_task(spark, monkeypatch):
    monkeypatch.setattr(facts, "TASK_ROWS", 100)
    table = made_facts(spark, 1000)
    assert facts.distinct_facts(table, ["person_id"]).rdd.getNumPartitions() == 40
    row = monthly_counts_from_facts(table).first()
    assert (row.row_cts, row.row_pts, row.total_pt) == (2000, 1000, 1000)


def test_eras_follow_a_bounded_number_of_facts_in_a_task(spark, monkeypatch):
    monkeypatch.setattr(facts, "TASK_ROWS", 100)
    eras = condition_eras(made_facts(spark, 1000))
    assert eras.rdd.getNumPartitions() == 40
    assert eras.count() == 1000 and eras.filter("condition_occurrence_count = 2").count() == 1000
