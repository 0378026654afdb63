"""Model jobs end to end on the smallest data set: saved models score like
the in-memory ones, and scoring keeps every test row."""

from __future__ import annotations

import math

from pyspark.ml import PipelineModel

from cohortlab.plans import model_jobs
from cohortlab.plans.common import wide_table


def test_model_save_load_scores_identically(spark, small_dir):
    rows = model_jobs.model_save_load(spark, small_dir).toPandas()
    test = wide_table(spark, small_dir, ("test",)).toPandas()
    assert sorted(rows.primary_key) == sorted(test.primary_key)
    assert all(math.isclose(b, a, rel_tol=1e-12, abs_tol=1e-12) for b, a in zip(rows.before, rows.after))


def test_predict_test_keeps_rows(spark, small_dir):
    pred = model_jobs.predict_test(spark, small_dir).toPandas()
    test = wide_table(spark, small_dir, ("test",)).toPandas()
    assert sorted(pred.primary_key) == sorted(test.primary_key)
    assert pred.target.map(math.isfinite).all()


def test_main_model_is_tuned_on_train_rows_and_refitted_on_all(spark, small_dir, tmp_path, monkeypatch):
    # Three rounds are enough to see which rows each fit had.
    space = {"max_iter": [3], "learning_rate": [0.1, 0.2], "max_leaves": [10], "min_samples_leaf": [5, 10]}
    monkeypatch.setattr(model_jobs, "MAIN_SPACE", space)
    rows = model_jobs.wide_learn(spark, small_dir).persist()
    train, held_back = model_jobs.split_rows(rows)
    model, validation = model_jobs.fit_main(rows, full_path=str(tmp_path / "full"))

    def fitted_rows(fitted: PipelineModel) -> int:
        return fitted.stages[-1].trees[0]._call_java("rootNode").impurityStats().count()

    assert fitted_rows(PipelineModel.load(str(tmp_path / "full"))) == rows.count()
    assert 0.8 * train.count() < fitted_rows(model) < train.count()
    assert validation.count() == held_back.count() > 0
