"""Updates of the stored wide table, with deliveries made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cohortlab.operators.drift import split_drift
from cohortlab.operators.integrate import integrate_full
from cohortlab.plans.common import census_tables
from cohortlab.sources.schemas import KEY


@pytest.fixture(scope="module")
def tables(spark, small_dir):
    return census_tables(spark, small_dir)


def test_drift_of_small_parts(spark):
    """Numbers by cumulative shares, texts by the shares of each value; a part without rows or values gives NULL."""
    rows = [("a", 1.0, "x", None), ("a", 2.0, "x", 1), ("a", None, "y", 2), ("b", 2.0, "z", None), ("b", 9.0, "x", None)]
    table = spark.createDataFrame(rows, "split string, n double, t string, gone int")
    found = {r.column_name: tuple(r)[1:] for r in split_drift(table, "a", "b").collect()}
    assert found["n"] == (pytest.approx(1 / 3), 0.0, 0.5, 0.5)
    assert found["t"] == (0.0, 0.0, 0.5, pytest.approx((1 / 6 + 1 / 3 + 1 / 2) / 2))
    assert found["gone"] == (pytest.approx(1 / 3), 1.0, None, None)
    scaled = split_drift(table.withColumn("n", F.col("n") * 1000), "a", "b").filter("column_name = 'n'").first()
    assert scaled.distance == 0.5
    nobody = split_drift(table.filter("split = 'a'"), "a", "b").collect()
    assert len(nobody) == 3 and {r.b_missing for r in nobody} == {None} and {r.distance for r in nobody} == {None}
