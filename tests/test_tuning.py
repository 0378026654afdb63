"""Settings, halving rounds, codes and rows of model fits, on rows built here."""

from __future__ import annotations

import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler

from cohortlab.operators.features import OrdinalEncoder
from cohortlab.plans import model_jobs, recipes as rc, tuning


def test_halving_ends_on_all_rows():
    assert tuning.halving_sizes(1001, 4, 2) == [501, 1001]
    assert tuning.halving_sizes(900, 9, 3) == [300, 900]
    assert tuning.halving_sizes(70, 1, 2) == [70]


def test_drawn_settings_give_different_models():
    base = model_jobs.COMPACT_SEARCH_BASE
    applied = lambda s: tuning.boosting(base, s).applied()
    drawn = tuning.draw_settings(model_jobs.COMPACT_SPACE, 100, applied=applied)
    assert len(drawn) == len({applied(s) for s in drawn}) == 24
    assert {tuning.boosting(base, s).depth() for s in drawn} == {3, 5, 7}
    assert len(tuning.draw_settings(model_jobs.COMPACT_SPACE, 100)) == 48


def test_even_draws_cover_each_parameter():
    drawn = tuning.draw_evenly(model_jobs.MAIN_SPACE, 12)
    for name, values in model_jobs.MAIN_SPACE.items():
        counts = [sum(s[name] == value for s in drawn) for value in values]
        assert max(counts) - min(counts) <= 2, (name, counts)
    assert len(tuning.draw_evenly({"a": [1, 2]}, 5)) == 2


def test_unseen_and_missing_codes(spark, tmp_path):
    train = spark.createDataFrame([(1, "b"), (2, "a"), (3, None)], "k long, v string")
    rows = spark.createDataFrame([(1, "a"), (2, "b"), (3, "z"), (4, None)], "k long, v string")
    model = Pipeline(stages=[OrdinalEncoder(inputCols=["v"], outputCols=["code"])]).fit(train)
    model.save(str(tmp_path / "codes"))
    for m in (model, PipelineModel.load(str(tmp_path / "codes"))):
        assert [r.code for r in m.transform(rows).orderBy("k").collect()] == [0.0, 1.0, -1.0, -1.0]


def test_boosting_uses_all_rows_and_keeps_the_leaf_bound(spark):
    rows = spark.createDataFrame([(k, float(k % 37), float(k % 37 % 5)) for k in range(600)], "primary_key long, x double, target double")
    rows = rc.with_early_stop_flag(VectorAssembler(inputCols=["x"], outputCol=rc.FEATURES).transform(rows))
    held_out = rows.filter("__early_stop").count()
    assert held_out > 0
    estimator = rc.BoostingSettings(max_iter=4, max_leaves=15).estimator()

    def fitted_rows(model) -> int:
        return model.trees[0]._call_java("rootNode").impurityStats().count()

    assert fitted_rows(estimator.fit(rows)) == 600 - held_out
    model = rc.fit_on_all(estimator, rows)
    assert fitted_rows(model) == 600
    assert all((tree.numNodes + 1) // 2 <= 15 for tree in model.trees)


def test_folds_curve_and_grid_score_every_row(spark, small_dir):
    # Three rounds or trees are enough to see that each part fits and scores.
    rows = model_jobs.compact_learn(spark, small_dir)
    build = lambda _rows: rc.compact_ordinal_recipe(rc.BoostingSettings(max_iter=3, learning_rate=0.3))
    folds = tuning.cross_validate(build, rows, k=2)
    assert [f for f, _, _ in folds] == [0, 1]
    assert sum(n for _, n, _ in folds) == rows.count()
    assert all(0.5 < r2 < 1 for _, _, r2 in folds)
    curve = tuning.learning_curve(build, rows, fractions=(0.5, 1.0), k=2)
    assert [f for f, _, _ in curve] == [0.5, 1.0]
    assert abs(curve[1][2] - sum(r2 for _, _, r2 in folds) / 2) < 0.02
    make = lambda model: (lambda _rows: rc.compact_ordinal_recipe(model))
    shallow, deep = tuning.search_grid(lambda s: rc.ForestSettings(**s), make, {"num_trees": [3], "max_depth": [2, 4]}, rows, k=2)
    assert deep[1] > shallow[1] and deep[2] and not shallow[2]


def test_settings_that_differ_in_rounds_share_a_fit(spark, small_dir, monkeypatch):
    rows = model_jobs.compact_learn(spark, small_dir)
    make = lambda model: (lambda _rows: rc.compact_ordinal_recipe(model))
    read = lambda s: rc.BoostingSettings(max_depth=3, early_stop=False, **s)
    settings = [{"max_iter": n, "learning_rate": rate} for n in (2, 5) for rate in (0.1, 0.3)]
    alone = [tuning.score_settings(read, make, [s], rows, k=2)[0] for s in settings]
    fits = []
    estimator = rc.BoostingSettings.estimator
    monkeypatch.setattr(rc.BoostingSettings, "estimator", lambda self, *args: fits.append(self) or estimator(self, *args))
    shared = tuning.score_settings(read, make, settings, rows, k=2)
    models = [f for f in fits if f.max_iter == 5]
    assert len(models) >= 4 and shared == pytest.approx(alone, abs=1e-9)
    trials = tuning.search_halving(read, make, {"max_iter": [2, 5], "learning_rate": [0.1, 0.3]}, rows, n_candidates=4, factor=4, k=2, rounds="max_iter")
    assert sorted(t["score"] for t in trials) == pytest.approx(sorted(alone), abs=1e-9)
    assert [t["setting"] for t in trials if t["kept"]] == [settings[3]]
