"""Model diagnostics: metrics, residuals, outlier bands, shares and top
values, all as DataFrames over (key, actual, predicted, features) rows.

Also holds ``GroupMeanRegressor``, a closed-form estimator (the mean label of
the row's group) that serves as a transparent baseline and as a stand-in
whose results have an exact SQL form.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.operators.profile import equal_width_histogram
from cohortlab.operators.stats import exact_quantiles, join_null_safe

EXTREME = "extreme_outlier"
MODERATE = "moderate_outlier"
NORMAL = "normal"


class GroupMeanRegressor(Estimator, DefaultParamsReadable, DefaultParamsWritable):
    """Predicts the mean label of the row's group (NULL is its own group);
    groups unseen in training get the overall mean."""

    groupCol = Param(Params._dummy(), "groupCol", "grouping column", TypeConverters.toString)
    labelCol = Param(Params._dummy(), "labelCol", "label column", TypeConverters.toString)
    predictionCol = Param(Params._dummy(), "predictionCol", "prediction column", TypeConverters.toString)

    @keyword_only
    def __init__(self, groupCol="HIGHEST_DIPLOMA", labelCol="target", predictionCol="prediction"):
        super().__init__()
        self._setDefault(groupCol="HIGHEST_DIPLOMA", labelCol="target", predictionCol="prediction")
        self._set(**self._input_kwargs)

    def _fit(self, df: DataFrame) -> "GroupMeanModel":
        g, y = self.getOrDefault(self.groupCol), self.getOrDefault(self.labelCol)
        # One row per group: bounded by the group column's domain.
        rows = df.groupBy(g).agg(F.avg(y).alias("m")).collect()
        overall = df.agg(F.avg(y)).first()[0]
        return GroupMeanModel(
            groupCol=g,
            predictionCol=self.getOrDefault(self.predictionCol),
            groups=[r[g] for r in rows if r[g] is not None],
            means=[float(r["m"]) for r in rows if r[g] is not None],
            nullMean=next((float(r["m"]) for r in rows if r[g] is None), float("nan")),
            overallMean=float(overall) if overall is not None else float("nan"),
        )


class GroupMeanModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    groupCol = Param(Params._dummy(), "groupCol", "grouping column", TypeConverters.toString)
    predictionCol = Param(Params._dummy(), "predictionCol", "prediction column", TypeConverters.toString)
    groups = Param(Params._dummy(), "groups", "group values", TypeConverters.toListString)
    means = Param(Params._dummy(), "means", "group means", TypeConverters.toListFloat)
    nullMean = Param(Params._dummy(), "nullMean", "mean of the NULL group (NaN if unseen)", TypeConverters.toFloat)
    overallMean = Param(Params._dummy(), "overallMean", "overall mean", TypeConverters.toFloat)

    @keyword_only
    def __init__(self, groupCol="HIGHEST_DIPLOMA", predictionCol="prediction", groups=(), means=(), nullMean=float("nan"), overallMean=float("nan")):
        super().__init__()
        self._setDefault(predictionCol="prediction", groups=[], means=[], nullMean=float("nan"), overallMean=float("nan"))
        kwargs = dict(self._input_kwargs)
        for k in ("groups", "means"):
            if k in kwargs:
                kwargs[k] = list(kwargs[k])
        self._set(**kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        g = F.col(self.getOrDefault(self.groupCol)).cast("string")
        overall = F.lit(self.getOrDefault(self.overallMean))
        null_mean = self.getOrDefault(self.nullMean)
        pairs = []
        for k, v in zip(self.getOrDefault(self.groups), self.getOrDefault(self.means)):
            pairs.extend([F.lit(k), F.lit(v)])
        by_group = F.try_element_at(F.create_map(*pairs), g) if pairs else F.lit(None).cast("double")
        null_value = overall if null_mean != null_mean else F.lit(null_mean)
        pred = F.when(g.isNull(), null_value).otherwise(F.coalesce(by_group, overall))
        return df.withColumn(self.getOrDefault(self.predictionCol), pred)


def r2_expr(sse_mean: Column, var_pop: Column) -> Column:
    """R² = 1 - MSE / population variance; 1 when both are 0, 0 when only the
    variance is 0."""
    return (
        F.when((var_pop == 0) & (sse_mean == 0), F.lit(1.0))
        .when(var_pop == 0, F.lit(0.0))
        .otherwise(1 - sse_mean / var_pop)
    )


def regression_metrics(df: DataFrame, actual: str, predicted: str, group_cols: Sequence[str] = ()) -> DataFrame:
    """Rows, R², MSE, RMSE and MAE per group in one aggregation."""
    err = F.col(actual) - F.col(predicted)
    agg = df.groupBy(*group_cols).agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.avg(err * err).alias("mse"),
        F.avg(F.abs(err)).alias("mae"),
        F.var_pop(actual).alias("__var"),
    )
    return agg.select(
        *group_cols,
        "rows",
        r2_expr(F.col("mse"), F.col("__var")).alias("r2"),
        "mse",
        F.sqrt("mse").alias("rmse"),
        "mae",
    )


def residual_columns(df: DataFrame, actual: str = "actual", predicted: str = "predicted") -> DataFrame:
    """Residual, absolute error and percentage error (NULL when the actual
    value is 0; divided by the signed actual)."""
    res = F.col(actual) - F.col(predicted)
    return df.withColumns(
        {
            "residual": res,
            "abs_error": F.abs(res),
            "pct_error": F.when(F.col(actual) != 0, 100 * F.abs(res) / F.col(actual)),
        }
    )


def percentile_thresholds(df: DataFrame, col: str = "abs_error", probs=(0.95, 0.99)) -> DataFrame:
    """Exact percentiles (linear interpolation) as one row ``p95``, ``p99``."""
    q = exact_quantiles(df, col, list(probs))
    return q.select(*[F.col(f"q_{i}").alias(f"p{round(p * 100)}") for i, p in enumerate(probs)])


def band_outliers(df: DataFrame, thresholds: DataFrame, col: str = "abs_error") -> DataFrame:
    """``outlier_category``: extreme above p99, moderate above p95, else normal
    (both tests strict). ``thresholds`` is the one-row table of p95, p99."""
    banded = join_null_safe(df, thresholds, [])
    return banded.withColumn(
        "outlier_category",
        F.when(F.col(col) > F.col("p99"), F.lit(EXTREME)).when(F.col(col) > F.col("p95"), F.lit(MODERATE)).otherwise(F.lit(NORMAL)),
    )


#: Groups with fewer errors than this get the range of all rows.
RANGE_MIN_ROWS = 200


def error_spreads(errors: DataFrame, error_col: str, group_col: str, coverage: float = 0.9) -> DataFrame:
    """(group, below, above): how far from a prediction the true value lies for
    a share ``coverage`` of each large group, and of all rows under ``__all``.
    ``below`` is at most 0 and ``above`` at least 0."""
    tail = (1 - coverage) / 2
    every = exact_quantiles(errors, error_col, [tail, 1 - tail])
    groups = exact_quantiles(errors, error_col, [tail, 1 - tail], [group_col]).filter(F.col("n") >= RANGE_MIN_ROWS)
    ends = F.least("q_0", F.lit(0.0)).alias("below"), F.greatest("q_1", F.lit(0.0)).alias("above")
    return groups.select(group_col, F.lit(False).alias("__all"), *ends).unionByName(
        every.select(F.lit(None).cast("string").alias(group_col), F.lit(True).alias("__all"), *ends)
    )


def with_range(scored: DataFrame, spreads: DataFrame, predicted: str, group_col: str) -> DataFrame:
    """Rows with the ends ``lower`` and ``upper`` of their prediction's range."""
    every = spreads.filter("__all").select(F.col("below").alias("__below"), F.col("above").alias("__above"))
    own = spreads.filter("not __all").drop("__all")
    found = join_null_safe(join_null_safe(scored, own, [group_col], "left"), every, [], "left")
    end = lambda side: F.col(predicted) + F.coalesce(F.col(side), F.col(f"__{side}"))
    return found.select(*scored.columns, end("below").alias("lower"), end("above").alias("upper"))


def band_report(res: DataFrame) -> DataFrame:
    """Per outlier band of a residual table: rows, their percentage, both
    percentile thresholds and the mean absolute error."""
    total = F.sum("rows").over(Window.partitionBy())  # one row per band
    per = res.groupBy("outlier_category").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"), F.avg("abs_error").alias("mean_abs_error")
    )
    return join_null_safe(per, percentile_thresholds(res), []).select(
        "outlier_category", "rows", (100 * F.col("rows") / total).alias("percentage"), "p95", "p99", "mean_abs_error"
    )


def sigma_report(res: DataFrame) -> DataFrame:
    """Mean absolute error plus two and three sample standard deviations, and
    the rows above each."""
    s = res.agg(F.avg("abs_error").alias("mean_abs_error"), F.stddev_samp("abs_error").alias("sd"))
    s = s.withColumn("t2", F.col("mean_abs_error") + 2 * F.col("sd")).withColumn(
        "t3", F.col("mean_abs_error") + 3 * F.col("sd")
    )
    counts = join_null_safe(res.select("abs_error"), s, []).agg(
        F.count_if(F.col("abs_error") > F.col("t2")).cast("bigint").alias("above_t2"),
        F.count_if(F.col("abs_error") > F.col("t3")).cast("bigint").alias("above_t3"),
    )
    return join_null_safe(s, counts, [])


def error_reports(res: DataFrame, numbers: Sequence[str], texts: Sequence[str], shares: Sequence[str]) -> dict[str, DataFrame]:
    """Where a model errs, from its residual table: bands, sigma thresholds,
    the ten worst predictions, common values and contrasts of extreme
    outliers, each band's make-up and a histogram of the residuals."""
    extreme = F.col("outlier_category") == EXTREME
    parts = [
        shares_within(fold_top_categories(res.withColumn(c, F.col(c).cast("string")), c), "outlier_category", c, "value")
        .withColumn("column_name", F.lit(c))
        for c in shares
    ]
    return {
        "bands": band_report(res),
        "sigma_thresholds": sigma_report(res),
        "worst": res.orderBy(F.desc("abs_error"), "primary_key", "predicted").limit(10),
        "top_values": top_values(res.filter(extreme), texts, 5),
        "contrast": numeric_contrast(res, numbers, extreme),
        "shares": reduce(DataFrame.unionByName, parts),
        "histogram": equal_width_histogram(res, "residual", 50),
    }


def shares_within(df: DataFrame, group_col: str, value_col: str, value_name: str | None = None) -> DataFrame:
    """Count of each non-NULL value within each group, the group's counted
    total and the percentage."""
    out_name = value_name or value_col
    counts = (
        df.filter(F.col(value_col).isNotNull())
        .groupBy(group_col, F.col(value_col).alias(out_name))
        .agg(F.count(F.lit(1)).alias("count"))
    )
    total = F.sum("count").over(Window.partitionBy(group_col))
    return counts.select(
        group_col,
        out_name,
        F.col("count").cast("bigint").alias("count"),
        total.cast("bigint").alias("total"),
        (100.0 * F.col("count") / total).alias("proportion"),
    )


def fold_top_categories(df: DataFrame, col: str, keep: int = 10, above: int = 15, other: str = "Other") -> DataFrame:
    """When ``col`` has more than ``above`` distinct non-NULL values, keep the
    ``keep`` most frequent (ties: smaller value) and map the rest, NULL
    included, to ``other``; otherwise leave values as they are."""
    counts = df.filter(F.col(col).isNotNull()).groupBy(col).count()
    # Distinct values of one column: bounded by the column's domain.
    top = counts.orderBy(F.desc("count"), F.asc(col)).limit(keep).collect()
    n_distinct = counts.count()
    if n_distinct <= above:
        return df
    kept = [r[col] for r in top]
    return df.withColumn(col, F.when(F.col(col).isin(*kept), F.col(col)).otherwise(F.lit(other)))


def top_values(df: DataFrame, cols: Sequence[str], k: int = 5) -> DataFrame:
    """The ``k`` most frequent non-NULL values of each column (count
    descending, then value ascending), with their rank from 1."""
    stacked = df.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in cols])).alias("__s")
    ).select("__s.*")
    counts = stacked.filter(F.col("value").isNotNull()).groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("count")
    )
    # Ranking runs on the small table of (column, value) counts.
    w = Window.partitionBy("column_name").orderBy(F.desc("count"), F.asc("value"))
    return counts.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k).select(
        "column_name", "rank", "value", F.col("count").cast("bigint").alias("count")
    )


def numeric_contrast(df: DataFrame, cols: Sequence[str], flag: Column, names=("extreme", "all")) -> DataFrame:
    """Mean and exact median of numeric columns for flagged rows and for all
    rows; NULL when a column has no value in a group."""
    sub, everyone = names
    stacked = df.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("__v"), flag.alias("__f"))
                    for c in cols
                ]
            )
        ).alias("__s")
    ).select("__s.*")
    both = stacked.filter(F.col("__f")).withColumn("grp", F.lit(sub)).unionByName(
        stacked.withColumn("grp", F.lit(everyone))
    ).drop("__f")
    means = both.groupBy("column_name", "grp").agg(F.avg("__v").alias("mean"))
    med = exact_quantiles(both, "__v", [0.5], ["column_name", "grp"]).select(
        "column_name", "grp", F.col("q_0").alias("median")
    )
    skeleton = df.sparkSession.createDataFrame(
        [(c, g) for c in cols for g in names], "column_name string, grp string"
    )
    return skeleton.join(means, ["column_name", "grp"], "left").join(med, ["column_name", "grp"], "left")
