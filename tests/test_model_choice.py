"""Comparison of fitted recipes, with few trees on the smallest tables."""

from __future__ import annotations

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from cohortlab.operators import diagnostics as dg
from cohortlab.plans import recipes as rc

QUICK = rc.BoostingSettings(max_iter=8, learning_rate=0.3, early_stop=False)


def test_ranges_hold_the_wanted_share(spark):
    """Errors of group a reach from -100 to 100; group b and the one without a name are too small for a range of their own."""
    errors = spark.range(1001).select(F.lit("a").alias("g"), (F.col("id") / 5 - 100).alias("e"))
    few = spark.createDataFrame([("b", 5.0), (None, 7.0)], "g string, e double")
    spreads = dg.error_spreads(errors.union(few), "e", "g", coverage=0.9)
    scored = spark.createDataFrame([("a", 1.0), ("b", 2.0), (None, 3.0), ("new", 4.0)], "g string, p double")
    found = {r.g: (r.lower - r.p, r.upper - r.p) for r in dg.with_range(scored, spreads, "p", "g").collect()}
    assert found["a"] == (pytest.approx(-90), pytest.approx(90))
    assert found["b"] == found[None] == found["new"] == (pytest.approx(-90, abs=0.5), pytest.approx(90, abs=0.5))
    one_sided = dg.error_spreads(errors.filter("e > 50"), "e", "g").collect()
    assert {r.below for r in one_sided} == {0.0}
