"""Jobs that follow sites over data cycles, against plain Python and on inputs that change."""

import shutil
import statistics
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from qualnet.operators import masking
from qualnet.session import ensure_checkpoint_dir
from qualnet.sources.tables import TableFolder
from qualnet.streaming import newest_result, start_heuristic


def same_order(rows):
    return sorted(rows, key=repr)


def violates(value, threshold, operator):
    return None not in (value, threshold) and (value > threshold if operator == "gt" else value < threshold)


def test_masks_outlast_new_sites(spark):
    seen = [(f"site {i}", f"v{50 + i % 5}") for i in range(60)]

    def mask(rows, secret="a"):
        return {r.site: r.sitenum for r in masking.stable_site_mask(spark.createDataFrame(rows, "site string, version string"), secret).collect()}

    everyone = mask(seen)
    assert len(set(everyone.values())) == len(seen) and min(everyone.values()) > 0
    earlier = [x for x in seen if x[1] < "v53"]
    assert mask(earlier[::-1]) == {site: everyone[site] for site, _ in earlier}
    assert sum(mask(seen, "b")[site] == n for site, n in everyone.items()) < 3


def test_streamed_heuristic_takes_late_facts(spark, data_root):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    facts = TableFolder(spark, f"{data_root}/sf0.001")["condition_facts"]
    late = F.pmod("condition_occurrence_id", F.lit(3)) == 0
    for part in (facts.filter(~late), facts.filter(late).union(facts.limit(50))):
        part.write.parquet(f"{base}/source/{part.count()}")
        # Each part is read by a query of its own, which goes on where the last one stopped.
        start_heuristic(spark, f"{base}/source/*", f"{ensure_checkpoint_dir(spark)}/{Path(base).name}", f"{base}/result").awaitTermination()
    counts = {}
    for r in facts.select("condition_occurrence_id", "site", F.last_day("condition_start_date").alias("m")).distinct().collect():
        counts.setdefault(r.site, {}).setdefault(r.m, set()).add(r[0])
    want = {}
    for site, months in counts.items():
        series = [(m, len(ids)) for m, ids in sorted(months.items())]
        for i in range(12, len(series) - 1):
            expected = 0.25 * series[i - 1][1] + 0.25 * series[i + 1][1] + 0.5 * series[i - 12][1]
            want[site, series[i][0]] = series[i][1], pytest.approx(series[i][1] / expected - 1)
    got = newest_result(spark, f"{base}/result").collect()
    assert len(got) == len(want) and {(r.site, r.month_end): (r.row_cts, r.check) for r in got} == want
