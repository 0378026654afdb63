"""Reports on fitted models: restored cells of the imputers, and where the main model errs."""

from __future__ import annotations

import pytest
from cohortlab.plans import model_jobs, recipes as rc
from cohortlab.sources.tables import input_dir


@pytest.fixture(scope="module")
def rows(spark, small_dir):
    return model_jobs.wide_learn(spark, small_dir)


def test_error_reports_of_the_main_model(spark, rows, small_dir):
    train, validation = model_jobs.split_rows(rows)
    model = rc.fit(rc.main_recipe(train, rc.BoostingSettings(max_iter=3)), train, on_all=False)
    table = model_jobs.store_residuals(spark, small_dir, model, validation)
    assert table.columns[:7] == ["primary_key", "actual", "predicted", "residual", "abs_error", "pct_error", "outlier_category"]
    columns = [c for c in rows.columns if c != "target"]
    assert table.columns[7:] == columns[1:]
    before = validation.select(*columns)
    assert table.select(*columns).exceptAll(before).isEmpty() and before.exceptAll(table.select(*columns)).isEmpty()
    total = validation.count()
    report = lambda name: spark.read.parquet(input_dir(spark, small_dir, "reports", "main", f"residual_{name}")).collect()
    assert sum(r.rows for r in report("bands")) == total and abs(sum(r.percentage for r in report("bands")) - 100) < 1e-9
    assert sum(r["count"] for r in report("histogram")) == total
    worst = sorted((r.abs_error for r in table.select("abs_error").collect()), reverse=True)[:10]
    assert sorted((r.abs_error for r in report("worst")), reverse=True) == worst
    assert {r.column_name for r in report("shares")} == set(model_jobs.ERROR_SHARES)
    assert {r.column_name for r in report("contrast")} == set(model_jobs.ERROR_NUMBERS)
    assert report("top_values") and report("sigma_thresholds")[0].above_t2 >= report("sigma_thresholds")[0].above_t3
