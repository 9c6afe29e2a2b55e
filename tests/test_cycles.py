"""Whole-cycle jobs in any order, masked publication and the sources of thresholds."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F
from qualnet.operators import masking


@pytest.fixture(scope="module")
def lists(spark):
    # Made-up concept list and categories for the test.
    return (spark.createDataFrame([("bmc_race", "RACE_0", 1)], "check_name string, concept string, include int"),
            spark.createDataFrame([("ecp_height", "vitals")], "check_name string, check_cat string"))


def rows(df):
    return sorted(map(repr, df.select(*[F.round(c, 9).alias(c) if t == "double" else F.col(c)
                                        for c, t in df.dtypes]).collect()))


def test_unmasked_sites_never_keep_their_name(spark):
    table = spark.createDataFrame([("a", 1), ("b", 2), ("total", 3), (None, 4)], "site string, n int")
    mask = spark.createDataFrame([("a", 7, "site 7")], "site string, sitenum int, site_anon string")
    got = {r.n: (r.site, r.sitenum) for r in masking.replace_sites(table, mask).collect()}
    assert got == {1: ("site 7", 7), 2: ("unknown site", None), 3: ("total", None), 4: ("unknown site", None)}
