"""Training, tuning, explanation and scoring jobs.

Labelled rows are split into train and validation by the seeded hash order
of their keys; every learning stage is fitted on train rows only, and
validation rows are scored once at the end. Fitted models and the reports on
them are saved under the shared folder, apart for each input folder, so
scoring jobs (batch or streaming) load them without the training data.
"""

from __future__ import annotations

import logging
from dataclasses import replace

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.operators import diagnostics as dg
from cohortlab.operators.sampling import exact_sample_keys, split_roles
from cohortlab.operators.stats import exact_quantiles
from cohortlab.plans import explain, recipes as rc, tuning
from cohortlab.plans.common import compact_table, learn_people, wide_table
from cohortlab.plans.diagnostic_jobs import banded_residuals
from cohortlab.plans.sampling_jobs import SAMPLE_SEED, SAMPLE_SIZE, VALIDATION_SEED
from cohortlab.sources.tables import input_dir, path_exists, stored_once, write_predictions_csv, write_snapshot

log = logging.getLogger("cohortlab.models")

# Search space of the main recipe: rounds, rate, leaves, depth, leaf size, L2.
MAIN_SPACE = {
    "max_iter": [200, 300, 400],
    "learning_rate": [0.01, 0.05, 0.1, 0.2],
    "max_leaves": [10, 15, 31, 63, 127],
    "max_depth": [None, 10, 20],
    "min_samples_leaf": [5, 10, 20, 50],
    "l2": [0, 0.1, 1, 2, 10],
}
# Search space of the compact recipe (depth alone bounds the trees).
COMPACT_SPACE = {
    "max_iter": [300, 500],
    "learning_rate": [0.03, 0.05],
    "max_depth": [3, 5, 7],
    "min_samples_leaf": [20, 40],
    "l2": [0, 0.1],
}
# Fixed boosting model of the advanced-imputation recipe.
ADVANCED = rc.BoostingSettings(max_iter=300, learning_rate=0.05, max_leaves=15, min_samples_leaf=5, l2=0.5)
# Boosted trees of the compact feature jobs.
COMPACT_BOOSTING = rc.BoostingSettings(max_iter=300, learning_rate=0.05, max_leaves=15, min_samples_leaf=5)
COMPACT_SEARCH_BASE = rc.BoostingSettings(max_leaves=None)
FOREST = rc.ForestSettings(num_trees=100, max_depth=20, min_samples_leaf=5)
OVERFIT_GAP = 0.1

# Search budgets: the halving search scores this many settings with
# ``SEARCH_FOLDS``-fold R² and keeps the best quarter on four times the rows;
# its last round uses all of them. Settings that differ in rounds share a fit.
HALVING_CANDIDATES = 12
HALVING_FACTOR = 4
SEARCH_FOLDS = 3
PARALLEL_FITS = 8


def _roles(rows: DataFrame) -> DataFrame:
    return rows.join(split_roles(rows, seed=VALIDATION_SEED), rc.KEY)


def split_rows(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Train and validation rows of labelled rows (role by key hash)."""
    r = _roles(rows)
    return r.filter(F.col("role") == "train").drop("role"), r.filter(F.col("role") == "validation").drop("role")


def wide_learn(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labelled wide rows, built and stored once: training and scoring read them many times."""
    return stored_once(wide_table(spark, base_dir, ("learn",)).drop("split"), "labelled")


def compact_learn(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labelled compact rows, likewise."""
    return stored_once(compact_table(spark, base_dir, ("learn",)).drop("split", "Insee_code"), "labelled")


def validation_output(model: PipelineModel, validation: DataFrame) -> DataFrame:
    """(primary_key, actual, predicted) of every validation row."""
    scored = rc.predict(model, validation, keep=(rc.KEY, rc.LABEL))
    return scored.select(rc.KEY, F.col(rc.LABEL).alias("actual"), F.col(rc.PREDICTION).alias("predicted"))


def holdout_report(model: PipelineModel, train: DataFrame, validation: DataFrame, name: str) -> DataFrame:
    """Train and validation R², MSE, RMSE and MAE; warns on overfitting."""
    parts = []
    for role, rows in (("train", train), ("validation", validation)):
        scored = rc.predict(model, rows, keep=(rc.LABEL,))
        parts.append(dg.regression_metrics(scored, rc.LABEL, rc.PREDICTION).withColumn("role", F.lit(role)))
    report = parts[0].unionByName(parts[1])
    r = {row["role"]: row for row in report.collect()}
    gap = r["train"]["r2"] - r["validation"]["r2"]
    log.info("%s: train r2 %.4f, validation r2 %.4f", name, r["train"]["r2"], r["validation"]["r2"])
    if gap > OVERFIT_GAP:
        log.warning("%s overfits: train r2 exceeds validation r2 by %.3f", name, gap)
    return report


def model_path(spark: SparkSession, base_dir: str, name: str) -> str:
    """Where the model ``name`` of an input folder is saved."""
    return input_dir(spark, base_dir, "models", name)


def save_report(report: DataFrame, spark: SparkSession, base_dir: str, model: str, name: str) -> DataFrame:
    """Store a report on a model under ``reports/<model>/<name>``."""
    return write_snapshot(report, input_dir(spark, base_dir, "reports", model, name))


def _save(model: PipelineModel, spark: SparkSession, base_dir: str, name: str) -> str:
    path = model_path(spark, base_dir, name)
    model.write().overwrite().save(path)
    return path


def _main_builder(settings: rc.BoostingSettings):
    return lambda rows: rc.main_recipe(rows, settings)


def _applied(base: rc.BoostingSettings):
    return lambda setting: tuning.boosting(base, setting).applied()


def _halving_search(train: DataFrame, candidates: int = HALVING_CANDIDATES, seed: int = 42) -> list[dict]:
    return tuning.search_halving(
        lambda s: tuning.boosting(rc.BoostingSettings(), s),
        _main_builder,
        MAIN_SPACE,
        train,
        n_candidates=candidates,
        factor=HALVING_FACTOR,
        k=SEARCH_FOLDS,
        seed=seed,
        parallelism=PARALLEL_FITS,
        applied=_applied(rc.BoostingSettings()),
        rounds="max_iter",
    )


def _winner(trials: list[dict]) -> dict:
    last = max(t["round"] for t in trials)
    return next(t["setting"] for t in trials if t["round"] == last and t["kept"])


def fit_main(rows: DataFrame, train_path: str | None = None, full_path: str | None = None) -> tuple[PipelineModel, DataFrame]:
    """Tune the main recipe by successive halving on the train rows of
    ``rows``, fit it on them and log hold-out metrics; save that model to
    ``train_path`` and a refit on all rows, with as many rounds as the first
    fit found useful, to ``full_path`` when given.
    Returns the train-rows model and the validation rows."""
    train, validation = split_rows(rows)
    best = tuning.boosting(rc.BoostingSettings(), _winner(_halving_search(train)))
    log.info("main recipe settings: %s", best)
    model = rc.fit(rc.main_recipe(train, best), train, on_all=False)
    holdout_report(model, train, validation, "main")
    if train_path:
        model.write().overwrite().save(train_path)
    if full_path:
        whole = replace(best, max_iter=model.stages[-1].getNumTrees, early_stop=False)
        rc.fit(rc.main_recipe(rows, whole), rows).write().overwrite().save(full_path)
    return model, validation


def train_main_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main recipe tuned by successive halving on train rows; validation
    predictions are returned, hold-out metrics logged, and the recipe is
    refitted on all labelled rows and saved for scoring."""
    model, validation = fit_main(
        wide_learn(spark, base_dir),
        train_path=model_path(spark, base_dir, "main_train"),
        full_path=model_path(spark, base_dir, "main"),
    )
    store_residuals(spark, base_dir, model, validation)
    return validation_output(model, validation)


#: Columns that the error reports of the main model describe.
ERROR_NUMBERS = ["AGE_2018", "Earnings_current", "WORKING_HOURS_current", "Earnings_retired", "WORKING_HOURS_retired"]
ERROR_SHARES = ["Sports", "HIGHEST_DIPLOMA", "Occupation_42", "AGE_2018", "sex", "activity_type"]


def store_residuals(spark: SparkSession, base_dir: str, model: PipelineModel, validation: DataFrame) -> DataFrame:
    """The main model's residual table and the reports on it, stored.

    The fills of the recipe change the person's columns, so these travel through it in a column of their own."""
    others = [c for c in validation.columns if c not in (rc.KEY, rc.LABEL)]
    carried = validation.withColumn("__before", F.struct(*others))
    scored = rc.predict(model, carried, keep=(rc.KEY, rc.LABEL, "__before")).withColumnRenamed(rc.PREDICTION, "predicted")
    errors = banded_residuals(scored).select(
        rc.KEY, "actual", "predicted", "residual", "abs_error", "pct_error", "outlier_category", "__before.*"
    )
    stored = save_report(errors, spark, base_dir, "main", "residuals")
    texts = [c for c, kind in stored.select(*others).dtypes if kind == "string"]
    for name, report in dg.error_reports(stored, ERROR_NUMBERS, texts, ERROR_SHARES).items():
        save_report(report, spark, base_dir, "main", f"residual_{name}")
    return stored


def residuals_of_main_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Errors and outlier band of every validation row under the tuned main
    model, with the person's other columns as they were before any fill. The
    model is trained first when it was not saved; reports per band, on
    extreme outliers and on the spread of errors are stored beside the table."""
    model = load_or_train(spark, base_dir, "main_train", train_main_model)
    _, validation = split_rows(wide_learn(spark, base_dir))
    return store_residuals(spark, base_dir, model, validation)


def search_halving(spark: SparkSession, base_dir: str, candidates: int = HALVING_CANDIDATES) -> DataFrame:
    """The successive-halving trial table of the main recipe on train rows,
    for a number of drawn settings."""
    trials = _halving_search(split_rows(wide_learn(spark, base_dir))[0], candidates)
    rows = [
        (t["round"], t["rows"], s.get("max_iter"), s.get("learning_rate"), s.get("max_leaves"), s.get("max_depth"),
         s.get("min_samples_leaf"), float(s.get("l2")), float(t["score"]), bool(t["kept"]))
        for t in trials
        for s in [t["setting"]]
    ]
    return spark.createDataFrame(
        rows,
        "round int, rows bigint, max_iter int, learning_rate double, max_leaves int, max_depth int, "
        "min_samples_leaf int, l2 double, mean_r2 double, kept boolean",
    )


def _advanced_builder(rows: DataFrame) -> rc.Recipe:
    return rc.main_recipe(rows, ADVANCED, cohort_imputation=True)


def train_advanced_imputation(spark: SparkSession, base_dir: str) -> DataFrame:
    """All nine cohort imputers, scaling, ordinal codes and fixed boosted
    trees, fitted on train rows; validation predictions returned and the
    model saved."""
    train, validation = split_rows(wide_learn(spark, base_dir))
    model = rc.fit(_advanced_builder(train), train)
    _save(model, spark, base_dir, "advanced_train")
    holdout_report(model, train, validation, "advanced imputation")
    return validation_output(model, validation)


def cross_validate(spark: SparkSession, base_dir: str, folds: int = 10) -> DataFrame:
    """Held-out R² of the advanced recipe on each of ten folds, every
    learning stage refitted outside the fold."""
    rows = wide_learn(spark, base_dir)
    results = tuning.cross_validate(_advanced_builder, rows, k=folds, seed=42, parallelism=folds)
    return spark.createDataFrame([(f, n, r) for f, n, r in results], "fold int, rows bigint, r2 double")


def learning_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean train and held-out R² of the main recipe at five training sizes."""
    rows = wide_learn(spark, base_dir)
    points = tuning.learning_curve(_main_builder(rc.BoostingSettings()), rows, k=5, parallelism=PARALLEL_FITS)
    return spark.createDataFrame(points, "fraction double, train_r2 double, cv_r2 double")


def permutation_importance(spark: SparkSession, base_dir: str, repeats: int = 10) -> DataFrame:
    """Mean and spread of the main model's drop in validation R² when each raw
    input column is shuffled, ten times per column."""
    model = load_or_train(spark, base_dir, "main_train", train_main_model)
    rows = wide_learn(spark, base_dir)
    _, validation = split_rows(rows)
    validation = write_snapshot(validation, input_dir(spark, base_dir, "snapshots", "validation"))
    inputs = [c for c in rows.columns if c not in (rc.KEY, rc.LABEL)]
    return explain.permutation_importance(model, validation, inputs, repeats=repeats)


def importance_summary(spark: SparkSession, base_dir: str, near_zero: float = 0.001) -> DataFrame:
    """Counts of positive, negative and near-zero permutation importances."""
    imp = permutation_importance(spark, base_dir)
    return imp.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("importance_mean") > 0).alias("positive"),
        F.count_if(F.col("importance_mean") < 0).alias("negative"),
        F.count_if(F.abs("importance_mean") < near_zero).alias("near_zero"),
    )


def _people_learn(spark: SparkSession, base_dir: str) -> DataFrame:
    return learn_people(spark, base_dir)


def train_forest_baseline(spark: SparkSession, base_dir: str) -> DataFrame:
    """A 100-tree forest on the person table alone with one-hot categories;
    validation predictions returned, model and grouped importances saved."""
    train, validation = split_rows(_people_learn(spark, base_dir))
    recipe = rc.forest_baseline_recipe(train, FOREST)
    model = rc.fit(recipe, train)
    _save(model, spark, base_dir, "forest_baseline")
    save_report(explain.grouped_importance(spark, model, recipe), spark, base_dir, "forest_baseline", "importance")
    holdout_report(model, train, validation, "forest baseline")
    return validation_output(model, validation)


def grouped_importance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Impurity importance of the baseline forest summed per source column."""
    train, _ = split_rows(_people_learn(spark, base_dir))
    recipe = rc.forest_baseline_recipe(train, FOREST)
    model = rc.fit(recipe, train)
    return explain.grouped_importance(spark, model, recipe)


def train_forest_full(spark: SparkSession, base_dir: str) -> DataFrame:
    """A 100-tree forest on the wide table with structural fills, -1 and n/a
    fills, scaling and one-hot codes; model and grouped importances saved."""
    train, validation = split_rows(wide_learn(spark, base_dir))
    recipe = rc.forest_full_recipe(train, FOREST)
    model = rc.fit(recipe, train)
    _save(model, spark, base_dir, "forest_full")
    save_report(explain.grouped_importance(spark, model, recipe), spark, base_dir, "forest_full", "importance")
    holdout_report(model, train, validation, "forest full")
    return validation_output(model, validation)


def fit_gradient_boosting(spark: SparkSession, base_dir: str) -> DataFrame:
    """Boosted trees on compact features (train medians and modes, ordinal
    codes); validation predictions."""
    train, validation = split_rows(compact_learn(spark, base_dir))
    model = rc.fit(rc.compact_ordinal_recipe(COMPACT_BOOSTING), train)
    return validation_output(model, validation)


def fit_random_forest(spark: SparkSession, base_dir: str) -> DataFrame:
    """A 100-tree forest on compact features, all features tried per split."""
    train, validation = split_rows(compact_learn(spark, base_dir))
    settings = rc.ForestSettings(num_trees=100, max_depth=20, min_samples_leaf=5, feature_subset="all")
    model = rc.fit(rc.compact_ordinal_recipe(settings), train)
    return validation_output(model, validation)


def _compact_search(rows: DataFrame) -> list[tuple[dict, float, bool]]:
    return tuning.search_random(
        lambda s: tuning.boosting(COMPACT_SEARCH_BASE, s),
        lambda model: (lambda _rows: rc.compact_recipe(model)),
        COMPACT_SPACE,
        rows,
        n_iter=8,
        k=3,
        seed=42,
        parallelism=PARALLEL_FITS,
        applied=_applied(COMPACT_SEARCH_BASE),
    )


def _sample(rows: DataFrame) -> DataFrame:
    keys = exact_sample_keys(rows, SAMPLE_SIZE, seed=SAMPLE_SEED)
    return rows.join(keys, rc.KEY, "left_semi")


def _trial_table(spark: SparkSession, trials) -> DataFrame:
    return spark.createDataFrame(
        [
            (s["max_iter"], float(s["learning_rate"]), s["max_depth"], s["min_samples_leaf"], float(s["l2"]), float(score), bool(best))
            for s, score, best in trials
        ],
        "max_iter int, learning_rate double, max_depth int, min_samples_leaf int, l2 double, mean_r2 double, best boolean",
    )


def search_random(spark: SparkSession, base_dir: str) -> DataFrame:
    """Eight drawn boosting settings scored by 3-fold R² on an exact
    15,000-row sample of labelled compact rows."""
    return _trial_table(spark, _compact_search(_sample(compact_learn(spark, base_dir))))


def train_compact_search(spark: SparkSession, base_dir: str) -> DataFrame:
    """Compact recipe tuned by random search on an exact sample of train
    rows, refitted on all train rows; model and trial table saved."""
    train, validation = split_rows(compact_learn(spark, base_dir))
    trials = _compact_search(_sample(train))
    best = next(s for s, _, b in trials if b)
    log.info("compact recipe settings: %s", best)
    save_report(_trial_table(spark, trials), spark, base_dir, "compact", "trials")
    model = rc.fit(rc.compact_recipe(tuning.boosting(COMPACT_SEARCH_BASE, best)), train)
    _save(model, spark, base_dir, "compact")
    holdout_report(model, train, validation, "compact")
    return validation_output(model, validation)


GRID_BOOSTING = {"max_iter": [25, 50, 75, 100, 150], "learning_rate": [0.05, 0.1], "max_depth": [3, 5]}
GRID_FOREST = {"num_trees": [50], "max_depth": [10, 20]}


def search_grid(
    spark: SparkSession, base_dir: str, boosting_grid: dict = GRID_BOOSTING, forest_grid: dict = GRID_FOREST
) -> DataFrame:
    """Exhaustive 5-fold search over a grid of boosting settings and one of
    forest settings on compact features with ordinal codes."""
    train, _ = split_rows(compact_learn(spark, base_dir))
    out = []
    grids = (
        ("boosting", boosting_grid, lambda s: rc.BoostingSettings(**{"max_leaves": None, **s})),
        ("forest", forest_grid, lambda s: rc.ForestSettings(**s)),
    )
    for family, grid, make_settings in grids:
        trials = tuning.search_grid(
            make_settings,
            lambda model: (lambda _rows: rc.compact_ordinal_recipe(model)),
            grid, train, k=5, parallelism=PARALLEL_FITS,
        )
        out.extend((family, str(sorted(s.items())), float(score), bool(best)) for s, score, best in trials)
    return spark.createDataFrame(out, "model string, settings string, mean_r2 double, best_of_model boolean")


def load_or_train(spark: SparkSession, base_dir: str, name: str, train_job) -> PipelineModel:
    """The saved model ``name`` of an input folder; trains it with
    ``train_job`` first when absent."""
    path = model_path(spark, base_dir, name)
    if not path_exists(spark, path):
        train_job(spark, base_dir).count()
    return PipelineModel.load(path)


def score_rows(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """(primary_key, target) predictions for every row, in any order."""
    return rc.predict(model, rows, keep=(rc.KEY,)).select(rc.KEY, F.col(rc.PREDICTION).alias(rc.LABEL))


def _summarise(pred: DataFrame, name: str) -> None:
    """Print mean, median, least and largest prediction."""
    s = pred.agg(F.avg("target").alias("mean"), F.min("target").alias("min"), F.max("target").alias("max")).first()
    if s["mean"] is not None:
        median = exact_quantiles(pred, "target", [0.5]).first()["q_0"]
        print(f"{name} predictions: mean {s['mean']:.4f}, median {median:.4f}, min {s['min']:.4f}, max {s['max']:.4f}")


def predict_test(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every test person scored with the saved main model, written as a
    headed CSV of primary_key and target; the written rows are returned."""
    model = load_or_train(spark, base_dir, "main", train_main_model)
    test = wide_table(spark, base_dir, ("test",)).drop("split")
    pred = score_rows(model, test)
    path = input_dir(spark, base_dir, "predictions", "test")
    write_predictions_csv(pred, path)
    out = spark.read.option("header", True).schema("primary_key bigint, target double").csv(path)
    _summarise(out, "test")
    return out


def predict_compact(spark: SparkSession, base_dir: str) -> DataFrame:
    """Compact test features scored with the saved compact model, written as
    a headed CSV."""
    model = load_or_train(spark, base_dir, "compact", train_compact_search)
    test = compact_table(spark, base_dir, ("test",)).drop("split", "Insee_code")
    pred = score_rows(model, test)
    path = input_dir(spark, base_dir, "predictions", "compact")
    write_predictions_csv(pred, path)
    return spark.read.option("header", True).schema("primary_key bigint, target double").csv(path)


def model_save_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fit the advanced recipe on all labelled rows, save it, load it back
    and score test rows with both: before and after must agree."""
    rows = wide_learn(spark, base_dir)
    model = rc.fit(_advanced_builder(rows), rows)
    path = _save(model, spark, base_dir, "advanced")
    test = wide_table(spark, base_dir, ("test",)).drop("split")
    ids = test.withColumn("__row", F.monotonically_increasing_id())
    # Score the same stored rows with both models and pair them by row id.
    rows_path = input_dir(spark, base_dir, "snapshots", "save_load_rows")
    stored = write_snapshot(ids, rows_path)
    before = rc.predict(model, stored, keep=("__row", rc.KEY)).withColumnRenamed(rc.PREDICTION, "before")
    # The saved model is loaded in a separate session that never saw the
    # training rows.
    fresh = spark.newSession()
    loaded = PipelineModel.load(path)
    after_path = input_dir(spark, base_dir, "snapshots", "save_load_scores")
    rc.predict(loaded, fresh.read.parquet(rows_path), keep=("__row",)).withColumnRenamed(
        rc.PREDICTION, "after"
    ).write.mode("overwrite").parquet(after_path)
    after = spark.read.parquet(after_path)
    return before.join(after, "__row").select(rc.KEY, "before", "after")


def integrate_train_predict(spark: SparkSession, base_dir: str) -> DataFrame:
    """End to end: integrate both splits, fit and save the main model, score
    and write test predictions. Each stage stores its output; a rerun after
    a stop resumes from the last stored stage."""
    from cohortlab.plans import end_to_end

    return end_to_end.run(spark, base_dir)
