"""Model stages on rows built here: the donor gate, persistence, and tree
recipes on a planted signal."""

from __future__ import annotations

import random

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import functions as F

from cohortlab.operators.model_impute import ModelImputer, ModelImputerModel, fit_partitions
from cohortlab.plans import recipes as rc
from cohortlab.plans.tuning import r2_of

SCHEMA = (
    "primary_key long, activity_type string, AGE_2018 long, HIGHEST_DIPLOMA string, Insee_code string, "
    "WORKING_HOURS_current double, ECONOMIC_SECTOR_current string"
)


def _donor_rows(n_donors: int):
    rng = random.Random(n_donors)
    rows = []
    for k in range(n_donors):
        dip = f"EDU1.{k % 9 + 1}"
        rows.append((k, "type1_1", 20 + k % 40, dip, f"{1000 + k % 13:05d}", 1200.0 + 50 * (k % 9) + rng.random(), "AZ" if k % 2 else "BE"))
    rows.append((10_000, "type1_1", 30, "EDU1.3", "01000", None, None))
    rows.append((10_001, "type1_2", 30, "EDU1.3", "01000", None, None))
    return rows


def _imputer():
    return ModelImputer(
        targetCols=["WORKING_HOURS_current", "ECONOMIC_SECTOR_current"],
        targetKinds=["regression", "classification"],
        donorCohort="activity_type = 'type1_1'",
        recipientCohort="activity_type = 'type1_1'",
        numericPredictors=["AGE_2018"],
        categoricalPredictors=["HIGHEST_DIPLOMA", "department", "Insee_code"],
        numTrees=3,
        maxDepth=4,
    )


def test_donor_gate(spark):
    for n, filled in ((100, False), (101, True)):
        df = spark.createDataFrame(_donor_rows(n), SCHEMA)
        model = _imputer().fit(df)
        out = {r.primary_key: r for r in model.transform(df).collect()}
        assert (out[10_000].WORKING_HOURS_current is not None) is filled
        assert (out[10_000].ECONOMIC_SECTOR_current in ("AZ", "BE")) is filled
        assert out[10_001].WORKING_HOURS_current is None
        assert [r[1] for r in model.report()] == [n, n]
        observed = {r[0]: r[5] for r in _donor_rows(n)[:n]}
        assert all(out[k].WORKING_HOURS_current == v for k, v in observed.items())


def test_model_imputer_round_trip(spark, tmp_path):
    df = spark.createDataFrame(_donor_rows(150), SCHEMA)
    model = Pipeline(stages=[_imputer()]).fit(df)
    path = str(tmp_path / "imputer")
    model.save(path)
    loaded = PipelineModel.load(path)
    assert isinstance(loaded.stages[0], ModelImputerModel)
    assert loaded.transform(df).collect() == model.transform(df).collect()


def _planted(spark, n=1200):
    rng = random.Random(7)
    rows = []
    for k in range(n):
        dip = f"EDU1.{k % 9 + 1}"
        noise = rng.gauss(0, 0.1)
        rows.append((k, dip, f"H{k % 3}", float(k % 50), float(k % 9) * 0.5 + noise))
    return spark.createDataFrame(rows, "primary_key long, HIGHEST_DIPLOMA string, Household string, junk double, target double")


def test_boosted_recipe_learns_signal_and_reloads(spark, tmp_path):
    df = _planted(spark)
    train, test = df.filter(F.col("primary_key") % 5 != 0), df.filter(F.col("primary_key") % 5 == 0)
    recipe = rc.tabular_recipe(["junk"], ["HIGHEST_DIPLOMA", "Household"], rc.BoostingSettings(max_iter=30, learning_rate=0.3, max_leaves=8))
    model = rc.fit(recipe, train)
    assert r2_of(model, test) > 0.9
    path = str(tmp_path / "gbt")
    model.save(path)
    again = PipelineModel.load(path)
    a = rc.predict(model, test).orderBy("primary_key").collect()
    b = rc.predict(again, test).orderBy("primary_key").collect()
    assert all(abs(x.prediction - y.prediction) <= 1e-12 * max(1.0, abs(x.prediction)) for x, y in zip(a, b))


def test_large_fits_get_larger_partitions_before_more_of_them(spark):
    assert [fit_partitions(rows) for rows in (0, 25_000, 2_500_000, 10_000_000)] == [1, 5, 32, 100]
    rows = spark.range(1_000_000)
    assert rc.spread(rows).rdd.getNumPartitions() == 32
