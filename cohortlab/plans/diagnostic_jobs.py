"""Diagnostic jobs over validation residuals.

The residuals come from a transparent baseline (the mean label of the
person's diploma group, fitted on train rows), so every report here has an
exact SQL counterpart; the same operators take the predictions of any fitted
model (see ``model_jobs``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlab.operators import diagnostics as dg
from cohortlab.operators.joins import distinct_by_key, join_parts
from cohortlab.operators.sampling import fold_ids, split_roles
from cohortlab.operators.stats import join_null_safe
from cohortlab.plans.common import census_tables, learn_people
from cohortlab.plans.sampling_jobs import FOLD_SEED, ROLES_SQL, VALIDATION_SEED, hash_sql
from cohortlab.sources.tables import stored_once

FEATURES = ["HIGHEST_DIPLOMA", "activity_type", "Occupation_42", "sex", "Household", "AGE_2018"]
RESIDUAL_COLUMNS = ["primary_key", "actual", "predicted", "residual", "abs_error", "pct_error", *FEATURES, "outlier_category"]
NUMERIC_CONTRAST = ["actual", "predicted", "residual", "abs_error", "pct_error", "AGE_2018"]


def labelled_with_roles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct labelled rows with their train/validation role, built and
    stored once: predictors, thresholds and reports each read them again. Rows
    are compared where their key is joined, so that they move once."""
    delivered = census_tables(spark, base_dir)["learn_people"]
    people = distinct_by_key(delivered, parts=join_parts([delivered]))
    roles = split_roles(people, seed=VALIDATION_SEED)
    return stored_once(people.join(roles, on="primary_key"), "roles")


def baseline_predictions(rows: DataFrame, group_col: str = "HIGHEST_DIPLOMA") -> DataFrame:
    """Group-mean predictions fitted on the train rows, for every row."""
    model = dg.GroupMeanRegressor(groupCol=group_col, labelCol="target", predictionCol="predicted").fit(
        rows.filter(F.col("role") == "train")
    )
    return model.transform(rows)


def residuals_of(scored: DataFrame) -> DataFrame:
    """The residual table of scored validation rows (``target``,
    ``predicted`` and the features), with percentile outlier bands."""
    return banded_residuals(scored).select(*RESIDUAL_COLUMNS)


def banded_residuals(scored: DataFrame) -> DataFrame:
    """Errors and outlier bands of scored rows, with all their columns."""
    base = dg.residual_columns(scored.withColumnRenamed("target", "actual"))
    return dg.band_outliers(base, dg.percentile_thresholds(base, "abs_error"))


def residual_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validation actuals, predictions, errors, features and outlier band."""
    scored = baseline_predictions(labelled_with_roles(spark, base_dir))
    return residuals_of(scored.filter(F.col("role") == "validation"))


# Validation residuals of the diploma-mean baseline, with outlier bands.
RESIDUAL_TABLE_SQL = f"""
WITH l AS (SELECT DISTINCT * FROM learn_people),
roles AS ({ROLES_SQL}),
lr AS (SELECT l.*, roles.role FROM l JOIN roles USING (primary_key)),
gm AS (SELECT HIGHEST_DIPLOMA, avg(target) AS m FROM lr WHERE role = 'train' GROUP BY 1),
am AS (SELECT avg(target) AS m FROM lr WHERE role = 'train'),
v AS (SELECT lr.*, coalesce(gm.m, am.m) AS predicted
      FROM lr LEFT JOIN gm ON lr.HIGHEST_DIPLOMA IS NOT DISTINCT FROM gm.HIGHEST_DIPLOMA, am
      WHERE role = 'validation'),
e AS (SELECT primary_key, target AS actual, predicted, target - predicted AS residual,
             abs(target - predicted) AS abs_error,
             CASE WHEN target = 0 THEN NULL ELSE 100 * abs(target - predicted) / target END AS pct_error,
             HIGHEST_DIPLOMA, activity_type, Occupation_42, sex, Household, AGE_2018 FROM v),
p AS (SELECT quantile_cont(abs_error, 0.95) AS p95, quantile_cont(abs_error, 0.99) AS p99 FROM e)
SELECT e.*, CASE WHEN abs_error > p99 THEN 'extreme_outlier' WHEN abs_error > p95 THEN 'moderate_outlier'
                 ELSE 'normal' END AS outlier_category
FROM e, p
"""


def regression_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """R², MSE, RMSE and MAE on train and on validation rows."""
    scored = baseline_predictions(labelled_with_roles(spark, base_dir))
    return dg.regression_metrics(scored, "target", "predicted", ["role"])


REGRESSION_METRICS_SQL = f"""
WITH l AS (SELECT DISTINCT * FROM learn_people),
roles AS ({ROLES_SQL}),
lr AS (SELECT l.*, roles.role FROM l JOIN roles USING (primary_key)),
gm AS (SELECT HIGHEST_DIPLOMA, avg(target) AS m FROM lr WHERE role = 'train' GROUP BY 1),
am AS (SELECT avg(target) AS m FROM lr WHERE role = 'train'),
s AS (SELECT lr.role, lr.target, coalesce(gm.m, am.m) AS p
      FROM lr LEFT JOIN gm ON lr.HIGHEST_DIPLOMA IS NOT DISTINCT FROM gm.HIGHEST_DIPLOMA, am),
a AS (SELECT role, count(*) AS rows, avg((target - p) * (target - p)) AS mse, avg(abs(target - p)) AS mae,
             var_pop(target) AS v FROM s GROUP BY role)
SELECT role, rows,
       CASE WHEN v = 0 AND mse = 0 THEN 1.0 WHEN v = 0 THEN 0.0 ELSE 1 - mse / v END AS r2,
       mse, sqrt(mse) AS rmse, mae
FROM a
"""


def overfit_gap(spark: SparkSession, base_dir: str, limit: float = 0.1) -> DataFrame:
    """Train R² minus validation R², flagged above ``limit``."""
    m = regression_metrics(spark, base_dir)
    return m.agg(
        F.max(F.when(F.col("role") == "train", F.col("r2"))).alias("train_r2"),
        F.max(F.when(F.col("role") == "validation", F.col("r2"))).alias("val_r2"),
    ).select(
        "train_r2", "val_r2", (F.col("train_r2") - F.col("val_r2")).alias("gap"),
        ((F.col("train_r2") - F.col("val_r2")) > limit).alias("overfit"),
    )


OVERFIT_GAP_SQL = f"""
WITH m AS ({REGRESSION_METRICS_SQL}),
t AS (SELECT max(r2) FILTER (WHERE role = 'train') AS train_r2,
             max(r2) FILTER (WHERE role = 'validation') AS val_r2 FROM m)
SELECT train_r2, val_r2, train_r2 - val_r2 AS gap, (train_r2 - val_r2) > 0.1 AS overfit FROM t
"""

COMPARED_MODELS = {"boosting": "HIGHEST_DIPLOMA", "forest": "activity_type"}


def compare_models(spark: SparkSession, base_dir: str) -> DataFrame:
    """Two predictors side by side on validation rows; the higher R² wins,
    the first listed on a tie."""
    rows = labelled_with_roles(spark, base_dir)
    parts = []
    for name, group in COMPARED_MODELS.items():
        scored = baseline_predictions(rows, group).filter(F.col("role") == "validation")
        parts.append(dg.regression_metrics(scored, "target", "predicted").withColumn("model", F.lit(name)))
    both = parts[0].unionByName(parts[1])
    order = F.create_map(*[x for i, n in enumerate(COMPARED_MODELS) for x in (F.lit(n), F.lit(i))])
    # Two rows: the ranking window is trivially small.
    w = Window.orderBy(F.desc("r2"), order[F.col("model")])
    return both.select(
        "model", F.col("r2").alias("val_r2"), F.col("rmse").alias("val_rmse"), F.col("mae").alias("val_mae"),
        (F.row_number().over(w) == 1).alias("winner"),
    )


def _group_mean_sql(group: str) -> str:
    return f"""
  SELECT lr.role, lr.target, coalesce(gm.m, am.m) AS p
  FROM lr LEFT JOIN (SELECT {group} AS g, avg(target) AS m FROM lr WHERE role = 'train' GROUP BY 1) gm
         ON lr.{group} IS NOT DISTINCT FROM gm.g,
       (SELECT avg(target) AS m FROM lr WHERE role = 'train') am
  WHERE lr.role = 'validation'"""


COMPARE_MODELS_SQL = f"""
WITH l AS (SELECT DISTINCT * FROM learn_people),
roles AS ({ROLES_SQL}),
lr AS (SELECT l.*, roles.role FROM l JOIN roles USING (primary_key)),
s AS (SELECT 'boosting' AS model, 0 AS o, * FROM ({_group_mean_sql('HIGHEST_DIPLOMA')})
      UNION ALL SELECT 'forest', 1, * FROM ({_group_mean_sql('activity_type')})),
a AS (SELECT model, o, avg((target - p) * (target - p)) AS mse, avg(abs(target - p)) AS mae, var_pop(target) AS v
      FROM s GROUP BY model, o),
r AS (SELECT model, o, CASE WHEN v = 0 AND mse = 0 THEN 1.0 WHEN v = 0 THEN 0.0 ELSE 1 - mse / v END AS r2,
             sqrt(mse) AS rmse, mae FROM a)
SELECT model, r2 AS val_r2, rmse AS val_rmse, mae AS val_mae,
       row_number() OVER (ORDER BY r2 DESC, o) = 1 AS winner
FROM r
"""


def cv_score_interval(spark: SparkSession, base_dir: str, folds: int = 10, group_col: str = "HIGHEST_DIPLOMA") -> DataFrame:
    """Mean of per-fold R² of the out-of-fold group-mean predictor, plus or
    minus two population standard deviations.

    All folds are scored in one pass: sums per (fold, group) give every
    out-of-fold mean as total minus in-fold, without refitting per fold."""
    people = learn_people(spark, base_dir)
    fcol = f"fold{folds}"
    rows = people.join(fold_ids(people, seed=FOLD_SEED, folds=(folds,)), on="primary_key").select(
        F.col(fcol).alias("fold"), F.col(group_col).alias("g"), "target"
    )
    fg = rows.groupBy("fold", "g").agg(F.sum("target").alias("s_fg"), F.count(F.lit(1)).alias("n_fg"))
    g_tot = rows.groupBy("g").agg(F.sum("target").alias("s_g"), F.count(F.lit(1)).alias("n_g"))
    f_tot = rows.groupBy("fold").agg(F.sum("target").alias("s_f"), F.count(F.lit(1)).alias("n_f"))
    all_tot = rows.agg(F.sum("target").alias("s"), F.count(F.lit(1)).alias("n"))
    stats = join_null_safe(join_null_safe(fg, g_tot, ["g"]), f_tot, ["fold"])
    stats = join_null_safe(stats, all_tot, [])
    outside_n = F.col("n_g") - F.col("n_fg")
    pred = F.when(outside_n > 0, (F.col("s_g") - F.col("s_fg")) / outside_n).otherwise(
        (F.col("s") - F.col("s_f")) / (F.col("n") - F.col("n_f"))
    )
    preds = stats.select("fold", "g", pred.alias("predicted"))
    scored = join_null_safe(rows, preds, ["fold", "g"])
    per_fold = dg.regression_metrics(scored, "target", "predicted", ["fold"])
    return per_fold.agg(F.avg("r2").alias("mean_r2"), F.stddev_pop("r2").alias("std_r2"), F.count(F.lit(1)).alias("folds")).select(
        "mean_r2", "std_r2", (F.col("mean_r2") - 2 * F.col("std_r2")).alias("low"),
        (F.col("mean_r2") + 2 * F.col("std_r2")).alias("high"), F.col("folds").cast("int").alias("folds"),
    )


CV_SCORE_INTERVAL_SQL = f"""
WITH l AS (SELECT DISTINCT * FROM learn_people),
f AS (SELECT primary_key, rk % 10 AS fold
      FROM (SELECT primary_key, row_number() OVER (ORDER BY {hash_sql(FOLD_SEED)}, primary_key) - 1 AS rk
            FROM (SELECT DISTINCT primary_key FROM learn_people))),
r AS (SELECT f.fold, l.HIGHEST_DIPLOMA AS g, l.target FROM l JOIN f USING (primary_key)),
s AS (SELECT r.fold, r.target,
             coalesce((SELECT avg(o.target) FROM r o WHERE o.fold <> r.fold AND o.g IS NOT DISTINCT FROM r.g),
                      (SELECT avg(o.target) FROM r o WHERE o.fold <> r.fold)) AS p
      FROM r),
a AS (SELECT fold, avg((target - p) * (target - p)) AS mse, var_pop(target) AS v FROM s GROUP BY fold),
k AS (SELECT CASE WHEN v = 0 AND mse = 0 THEN 1.0 WHEN v = 0 THEN 0.0 ELSE 1 - mse / v END AS r2 FROM a)
SELECT avg(r2) AS mean_r2, stddev_pop(r2) AS std_r2, avg(r2) - 2 * stddev_pop(r2) AS low,
       avg(r2) + 2 * stddev_pop(r2) AS high, CAST(count(*) AS INTEGER) AS folds
FROM k
"""


def outlier_percentile_bands(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows and mean absolute error per outlier band, with the thresholds."""
    return dg.band_report(residual_table(spark, base_dir)).drop("percentage")


OUTLIER_PERCENTILE_BANDS_SQL = f"""
WITH r AS ({RESIDUAL_TABLE_SQL}),
p AS (SELECT quantile_cont(abs_error, 0.95) AS p95, quantile_cont(abs_error, 0.99) AS p99 FROM r)
SELECT outlier_category, count(*) AS rows, any_value(p95) AS p95, any_value(p99) AS p99,
       avg(abs_error) AS mean_abs_error
FROM r, p GROUP BY outlier_category
"""


def outlier_sigma_thresholds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean absolute error plus two and three sample standard deviations."""
    return dg.sigma_report(residual_table(spark, base_dir))


OUTLIER_SIGMA_THRESHOLDS_SQL = f"""
WITH r AS ({RESIDUAL_TABLE_SQL}),
s AS (SELECT avg(abs_error) AS mean_abs_error, stddev_samp(abs_error) AS sd FROM r),
t AS (SELECT mean_abs_error, sd, mean_abs_error + 2 * sd AS t2, mean_abs_error + 3 * sd AS t3 FROM s)
SELECT mean_abs_error, sd, t2, t3,
       (SELECT count(*) FROM r WHERE abs_error > t2) AS above_t2,
       (SELECT count(*) FROM r WHERE abs_error > t3) AS above_t3
FROM t
"""


def outlier_numeric_contrast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean and median of numeric columns: extreme outliers against all rows."""
    res = residual_table(spark, base_dir)
    return dg.numeric_contrast(res, NUMERIC_CONTRAST, F.col("outlier_category") == dg.EXTREME)


OUTLIER_NUMERIC_CONTRAST_SQL = f"""
WITH r AS ({RESIDUAL_TABLE_SQL}),
u AS (SELECT outlier_category = 'extreme_outlier' AS ext, 'actual' AS column_name, actual AS v FROM r
      UNION ALL SELECT outlier_category = 'extreme_outlier', 'predicted', predicted FROM r
      UNION ALL SELECT outlier_category = 'extreme_outlier', 'residual', residual FROM r
      UNION ALL SELECT outlier_category = 'extreme_outlier', 'abs_error', abs_error FROM r
      UNION ALL SELECT outlier_category = 'extreme_outlier', 'pct_error', pct_error FROM r
      UNION ALL SELECT outlier_category = 'extreme_outlier', 'AGE_2018', CAST(AGE_2018 AS DOUBLE) FROM r),
g AS (SELECT column_name, 'extreme' AS grp, v FROM u WHERE ext UNION ALL SELECT column_name, 'all', v FROM u),
k AS (SELECT * FROM (VALUES ('actual'), ('predicted'), ('residual'), ('abs_error'), ('pct_error'), ('AGE_2018')) a(column_name),
      (VALUES ('extreme'), ('all')) b(grp))
SELECT k.column_name, k.grp, avg(g.v) AS mean, median(g.v) AS median
FROM k LEFT JOIN g ON k.column_name = g.column_name AND k.grp = g.grp
GROUP BY k.column_name, k.grp
"""


def worst_predictions(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The ten largest absolute errors among extreme outliers (a top-k report)."""
    res = residual_table(spark, base_dir).filter(F.col("outlier_category") == dg.EXTREME)
    top = res.orderBy(F.desc("abs_error"), F.asc("primary_key"), F.asc("predicted")).limit(k)
    # At most k rows reach the ranking window.
    w = Window.orderBy(F.desc("abs_error"), F.asc("primary_key"), F.asc("predicted"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), *RESIDUAL_COLUMNS)


WORST_PREDICTIONS_SQL = f"""
WITH r AS ({RESIDUAL_TABLE_SQL})
SELECT CAST(row_number() OVER (ORDER BY abs_error DESC, primary_key, predicted) AS INTEGER) AS rank, *
FROM r WHERE outlier_category = 'extreme_outlier'
ORDER BY abs_error DESC, primary_key, predicted LIMIT 10
"""

TOP_VALUE_COLUMNS = ["HIGHEST_DIPLOMA", "activity_type", "Occupation_42", "sex", "Household"]


def top_values_per_column(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """Five most frequent values of each categorical feature among extreme outliers."""
    res = residual_table(spark, base_dir).filter(F.col("outlier_category") == dg.EXTREME)
    return dg.top_values(res, TOP_VALUE_COLUMNS, k)


TOP_VALUES_PER_COLUMN_SQL = f"""
WITH r AS (SELECT * FROM ({RESIDUAL_TABLE_SQL}) WHERE outlier_category = 'extreme_outlier'),
u AS (SELECT 'HIGHEST_DIPLOMA' AS column_name, HIGHEST_DIPLOMA AS value FROM r
      UNION ALL SELECT 'activity_type', activity_type FROM r
      UNION ALL SELECT 'Occupation_42', Occupation_42 FROM r
      UNION ALL SELECT 'sex', sex FROM r
      UNION ALL SELECT 'Household', Household FROM r),
c AS (SELECT column_name, value, count(*) AS count FROM u WHERE value IS NOT NULL GROUP BY 1, 2),
k AS (SELECT column_name, CAST(row_number() OVER (PARTITION BY column_name ORDER BY count DESC, value) AS INTEGER) AS rank,
             value, count FROM c)
SELECT * FROM k WHERE rank <= 5
"""


def share_within_group(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each activity type's share of rows within each outlier band."""
    return dg.shares_within(residual_table(spark, base_dir), "outlier_category", "activity_type")


SHARE_WITHIN_GROUP_SQL = f"""
WITH r AS ({RESIDUAL_TABLE_SQL}),
c AS (SELECT outlier_category, activity_type, count(*) AS count FROM r WHERE activity_type IS NOT NULL GROUP BY 1, 2)
SELECT outlier_category, activity_type, count, sum(count) OVER (PARTITION BY outlier_category) AS total,
       100.0 * count / sum(count) OVER (PARTITION BY outlier_category) AS proportion
FROM c
"""


def share_top_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of occupations within each outlier band, rare ones folded into Other."""
    res = residual_table(spark, base_dir)
    folded = dg.fold_top_categories(res, "Occupation_42", keep=10, above=15)
    return dg.shares_within(folded, "outlier_category", "Occupation_42", "value")


SHARE_TOP_CATEGORIES_SQL = f"""
WITH r AS ({RESIDUAL_TABLE_SQL}),
c AS (SELECT Occupation_42 AS v, count(*) AS n FROM r WHERE Occupation_42 IS NOT NULL GROUP BY 1),
d AS (SELECT count(*) AS nd FROM c),
t AS (SELECT v FROM c ORDER BY n DESC, v LIMIT 10),
m AS (SELECT r.outlier_category,
             CASE WHEN (SELECT nd FROM d) <= 15 THEN r.Occupation_42
                  WHEN r.Occupation_42 IN (SELECT v FROM t) THEN r.Occupation_42 ELSE 'Other' END AS value
      FROM r),
k AS (SELECT outlier_category, value, count(*) AS count FROM m WHERE value IS NOT NULL GROUP BY 1, 2)
SELECT outlier_category, value, count, sum(count) OVER (PARTITION BY outlier_category) AS total,
       100.0 * count / sum(count) OVER (PARTITION BY outlier_category) AS proportion
FROM k
"""


def approx_error_percentiles(spark: SparkSession, base_dir: str, accuracy: int = 100_000) -> DataFrame:
    """Approximate 95th and 99th percentiles of validation absolute errors
    (one pass with a bounded sketch; rank error at most n / accuracy) and the
    rows strictly above each."""
    res = residual_table(spark, base_dir).select("abs_error")
    approx = res.agg(F.percentile_approx("abs_error", [0.95, 0.99], accuracy).alias("__p"))
    counted = join_null_safe(res, approx, []).agg(
        F.first("__p").alias("__p"),
        F.count_if(F.col("abs_error") > F.col("__p")[0]).alias("__a0"),
        F.count_if(F.col("abs_error") > F.col("__p")[1]).alias("__a1"),
    )
    rows = F.array(
        F.struct(F.lit(95).alias("q"), F.col("__p")[0].alias("value"), F.col("__a0").alias("above")),
        F.struct(F.lit(99).alias("q"), F.col("__p")[1].alias("value"), F.col("__a1").alias("above")),
    )
    return counted.select(F.explode(rows).alias("r")).select(
        F.col("r.q").cast("int").alias("q"), F.col("r.value").alias("value"), F.col("r.above").cast("bigint").alias("above")
    )
