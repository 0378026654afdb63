"""Schema checks report what the delivered files hold, not what the library expects."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from cohortlab.plans import integration_jobs as jobs


@pytest.fixture
def deliver(spark, small_dir, tmp_path):
    """A folder with the person tables, one of them changed."""

    def write(name, change):
        for table in ("learn_people", "test_people", "sport_codes"):
            rows = spark.read.parquet(os.path.join(small_dir, f"{table}.parquet"))
            (change(rows) if table == name else rows).write.parquet(str(tmp_path / f"{table}.parquet"))
        return str(tmp_path)

    return write


def statuses(spark, folder):
    rows = jobs.check_schema_parity(spark, folder).collect()
    return {r.column_name: r.status for r in rows if r.status != "same"}, {r.ok for r in rows}


def test_absent_required_column_is_reported(spark, deliver):
    rows = jobs.check_required_columns(spark, deliver("learn_people", lambda rows: rows.drop("Occupation_42"))).collect()
    assert [(r.table_name, r.column_name) for r in rows if not r.present] == [("learn_people", "Occupation_42")]


def test_clashing_headers_are_rejected(spark, deliver):
    clash = deliver("sport_codes", lambda rows: rows.withColumn("Code two", F.lit(1)))
    with pytest.raises(ValueError, match="clash"):
        jobs.normalize_headers(spark, clash)


def test_outputs_of_two_folders_stay_apart(spark, small_dir, odd_dir):
    first = jobs.integrate_compact(spark, small_dir)
    rows = first.count()
    jobs.integrate_compact(spark, odd_dir).count()
    assert first.count() == first.filter("split is not null").count() == rows
