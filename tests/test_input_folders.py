"""Input folders as they come: satellites without a file, CSV files, and runs that stop and resume."""

from __future__ import annotations

import os

import pytest
from cohortlab.plans.common import wide_table
from cohortlab.sources.schemas import SCHEMAS
from cohortlab.sources.tables import read_table, scan_csv


def test_wide_table_without_a_satellite_file(spark, small_dir, tmp_path):
    for name in os.listdir(small_dir):
        if name != "pensions.parquet":
            os.symlink(os.path.join(small_dir, name), tmp_path / name)
    complete, partial = wide_table(spark, small_dir, ("test",)), wide_table(spark, str(tmp_path), ("test",))
    assert partial.schema.names == complete.schema.names
    assert partial.filter("RETIREMENT_INCOME is not null").count() == 0
    assert partial.select("primary_key").distinct().count() == complete.select("primary_key").distinct().count()


def test_missing_person_table_raises(spark, tmp_path):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        wide_table(spark, str(tmp_path), ("test",)).count()


def test_csv_with_a_schema_equals_the_table(spark, small_dir, tmp_path):
    table = read_table(spark, small_dir, "pensions")
    path = str(tmp_path / "pensions")
    table.write.option("header", True).option("nullValue", "NA").csv(path)
    again = scan_csv(spark, path, SCHEMAS["pensions"])
    assert again.schema.simpleString() == table.schema.simpleString()
    assert again.exceptAll(table).isEmpty() and table.exceptAll(again).isEmpty()
