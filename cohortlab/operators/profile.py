"""Profiling operators: missing cells, cardinalities, summaries, category
counts, histograms, box-plot figures and kernel densities, as DataFrames.

Wide per-column statistics are computed in one aggregation and unpivoted;
per-group figures use partial aggregation, and order statistics come from
``stats.exact_quantiles`` so no group is ever collected into one task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlab.operators.stats import exact_quantiles, join_group_figures, join_null_safe
from cohortlab.sources.tables import stored_once


def _q(c: str) -> str:
    return f"`{c}`"


def missing_cell(df: DataFrame, c: str):
    dt = df.schema[c].dataType
    col = F.col(_q(c))
    if isinstance(dt, (T.DoubleType, T.FloatType)):
        return col.isNull() | F.isnan(col)
    return col.isNull()


def missing_by_group(df: DataFrame, group_cols=("split", "activity_type"), skip=("split", "primary_key")) -> DataFrame:
    """Rows and NULL (or NaN) cells per group and column, in long form."""
    cols = [c for c in df.columns if c not in skip]
    wide = df.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("rows"), *[F.count_if(missing_cell(df, c)).alias(f"m{i}") for i, c in enumerate(cols)]
    )
    long = wide.unpivot([*group_cols, "rows"], [f"m{i}" for i in range(len(cols))], "__slot", "missing")
    names = df.sparkSession.createDataFrame([(f"m{i}", c) for i, c in enumerate(cols)], "__slot string, column_name string")
    return long.join(F.broadcast(names), "__slot").select(
        *group_cols, "column_name", F.col("rows").cast("bigint").alias("rows"), F.col("missing").cast("bigint").alias("missing")
    )


def profile_table(df: DataFrame) -> DataFrame:
    """One row per column: position, type name, row count, missing cells
    (NaN counted), column count and the table's total missing cells."""
    spark = df.sparkSession
    cols = df.columns
    counts = df.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count_if(missing_cell(df, c)).alias(f"m{i}") for i, c in enumerate(cols)],
    )
    long = counts.unpivot("__rows", [f"m{i}" for i in range(len(cols))], "__slot", "missing")
    meta = spark.createDataFrame(
        [(f"m{i}", c, i, df.schema[c].dataType.simpleString()) for i, c in enumerate(cols)],
        "__slot string, column_name string, position int, data_type string",
    )
    out = long.join(F.broadcast(meta), on="__slot")
    # The unpivoted table has one row per column, so a global window is cheap.
    total = F.sum("missing").over(Window.partitionBy())
    return out.select(
        "column_name",
        "position",
        "data_type",
        F.col("__rows").cast("bigint").alias("rows"),
        F.col("missing").cast("bigint").alias("missing"),
        F.lit(len(cols)).cast("int").alias("columns"),
        total.cast("bigint").alias("total_missing"),
    )


def distinct_counts(
    df: DataFrame, group_cols: Sequence[str] = (), approx_rsd: float | None = None
) -> DataFrame:
    """Distinct non-NULL values of every other column, per group.

    Both work in long form on (group, column, value) triples: exact counts
    deduplicate them with partial aggregation before one shuffle; with
    ``approx_rsd`` each (group, column) keeps one HyperLogLog++ sketch, so
    memory per task is one small sketch per column. NULL cells stay in, so that
    a column without values has its row and the table is read only once."""
    groups = list(group_cols)
    cols = [c for c in df.columns if c not in groups]
    values = df.select(
        *groups,
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), _clean(df, c).cast("string").alias("__v")) for c in cols])
        ).alias("__s"),
    ).select(*groups, "__s.*")
    if approx_rsd is None:
        values, counted = values.distinct(), F.count("__v")
    else:
        counted = F.approx_count_distinct("__v", approx_rsd)
    return values.groupBy(*groups, "column_name").agg(counted.cast("bigint").alias("n_distinct"))


def _clean(df: DataFrame, c: str):
    """A column with NaN as NULL and -0.0 as 0.0, so text forms of equal
    numbers are equal."""
    col = F.col(_q(c))
    if isinstance(df.schema[c].dataType, (T.DoubleType, T.FloatType)):
        col = F.nanvl(col, F.lit(None).cast("double"))
        col = F.when(col == 0, F.lit(0.0)).otherwise(col)
    return col


def summary_by_group(df: DataFrame, value_col: str, group_col: str, all_label: str = "ALL") -> DataFrame:
    """Count, mean, exact median, minimum and maximum of a value per group
    (NULL its own group), plus one row over all rows labelled ``all_label``."""
    # Several figures read these two columns: what leads to them runs once.
    base = stored_once(df.select(F.col(group_col).cast("string").alias(group_col), F.col(value_col).alias("__v")), "values")
    everything = base.select(F.lit(all_label).alias(group_col), "__v")
    stacked = base.unionByName(everything)
    aggs = stacked.groupBy(group_col).agg(
        F.count("__v").alias("n"),
        F.avg("__v").alias("mean"),
        F.min("__v").alias("min"),
        F.max("__v").alias("max"),
    )
    med = exact_quantiles(stacked, "__v", [0.5], [group_col]).select(group_col, F.col("q_0").alias("median"))
    return join_null_safe(aggs, med, [group_col], "left").select(
        group_col, F.col("n").cast("bigint").alias("n"), "mean", "median", "min", "max"
    )


def value_shares(df: DataFrame, col: str, digits: int = 2) -> DataFrame:
    """Count of each non-NULL value and its percentage of non-NULL rows,
    rounded half away from zero."""
    counts = df.filter(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("count"))
    # One row per distinct value: the total over that small table is a
    # global window on a table bounded by the column's domain.
    total = F.sum("count").over(Window.partitionBy())
    pct = F.round(
        (F.col("count").cast("decimal(38,0)") * F.lit(100)).cast("decimal(38,12)") / total, digits
    ).cast("double")
    return counts.select(col, F.col("count").cast("bigint").alias("count"), pct.alias("pct"))


def category_counts_by_split(
    tables: dict[str, DataFrame], cols: Sequence[str], split_names: Sequence[str]
) -> DataFrame:
    """Per column and non-NULL value: its row count in each split, 0 where
    absent. ``tables`` maps split name to rows."""
    parts = []
    for split, df in tables.items():
        stacked = df.select(
            F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in cols])).alias("__s")
        ).select("__s.*")
        parts.append(stacked.withColumn("__split", F.lit(split)))
    allrows = parts[0]
    for p in parts[1:]:
        allrows = allrows.unionByName(p)
    return (
        allrows.filter(F.col("value").isNotNull())
        .groupBy("column_name", "value")
        .agg(*[F.count_if(F.col("__split") == s).cast("bigint").alias(f"{s}_count") for s in split_names])
    )


def equal_width_histogram(df: DataFrame, value_col: str, bins: int = 50) -> DataFrame:
    """Counts in ``bins`` equal-width bins from the minimum to the maximum;
    the last bin is closed; empty bins included. A constant column spans
    [v - 0.5, v + 0.5]."""
    spark = df.sparkSession
    vals = df.select(F.col(value_col).cast("double").alias("__v")).filter(F.col("__v").isNotNull())
    # The range is two numbers; it fixes the bin edges.
    lo, hi = vals.agg(F.min("__v"), F.max("__v")).first()
    if lo is None:
        return spark.createDataFrame([], "bin int, left double, right double, count bigint")
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    width = (hi - lo) / bins
    idx = F.least(F.floor((F.col("__v") - F.lit(lo)) / F.lit(width)).cast("int") + 1, F.lit(bins))
    counted = vals.select(idx.alias("bin")).groupBy("bin").agg(F.count(F.lit(1)).alias("count"))
    edges = spark.range(1, bins + 1).select(
        F.col("id").cast("int").alias("bin"),
        (F.lit(lo) + (F.col("id") - 1) * F.lit(width)).alias("left"),
        (F.lit(lo) + F.col("id") * F.lit(width)).alias("right"),
    )
    return edges.join(counted, on="bin", how="left").select(
        "bin", "left", "right", F.coalesce("count", F.lit(0)).cast("bigint").alias("count")
    )


def box_figures(df: DataFrame, value_col: str, group_col: str) -> DataFrame:
    """Quartiles (linear interpolation), whiskers at the furthest values within
    1.5 IQR of the box, and the number of values beyond them, per group."""
    base = stored_once(
        df.select(F.col(group_col), F.col(value_col).cast("double").alias("__v")).filter(F.col("__v").isNotNull()), "values"
    )
    q = exact_quantiles(base, "__v", [0.25, 0.5, 0.75], [group_col]).select(
        group_col, F.col("q_0").alias("q1"), F.col("q_1").alias("median"), F.col("q_2").alias("q3")
    )
    q = q.withColumn("__lo_fence", F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))).withColumn(
        "__hi_fence", F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))
    )
    joined = join_group_figures(base, q, [group_col])
    whiskers = joined.groupBy(group_col).agg(
        F.min(F.when(F.col("__v") >= F.col("__lo_fence"), F.col("__v"))).alias("whisker_low"),
        F.max(F.when(F.col("__v") <= F.col("__hi_fence"), F.col("__v"))).alias("whisker_high"),
    )
    beyond = join_group_figures(joined, whiskers, [group_col]).groupBy(group_col).agg(
        F.count_if((F.col("__v") < F.col("whisker_low")) | (F.col("__v") > F.col("whisker_high"))).alias("n_beyond")
    )
    out = join_null_safe(join_null_safe(q, whiskers, [group_col]), beyond, [group_col])
    return out.select(
        group_col, "q1", "median", "q3", "whisker_low", "whisker_high", F.col("n_beyond").cast("bigint").alias("n_beyond")
    )


# Gaussian terms beyond this many bandwidths are below exp(-760), which is
# exactly 0.0 in double precision: skipping them changes no bit of the sum.
KERNEL_REACH = 39.0


def gaussian_kde(
    values: DataFrame,
    value_col: str,
    group_col: str,
    grid: DataFrame,
) -> DataFrame:
    """Gaussian kernel density per group at grid points.

    ``grid`` has one row per group with ``g0`` (first point), ``step`` and
    ``points`` (count). Bandwidth: sample standard deviation x n^(-1/5).
    Groups with fewer than 2 values or zero spread give no rows.

    Values are first counted by distinct value; each distinct value then
    emits only the grid points within ``KERNEL_REACH`` bandwidths (a bounded
    range per value, no cross product), and the contributions are summed per
    (group, point)."""
    vals = values.select(F.col(group_col), F.col(value_col).cast("double").alias("__v")).filter(F.col("__v").isNotNull())
    stats = vals.groupBy(group_col).agg(
        F.count(F.lit(1)).alias("__n"), F.stddev_samp("__v").alias("__sd")
    ).filter((F.col("__n") >= 2) & (F.col("__sd") > 0))
    stats = stats.withColumn("__b", F.col("__sd") * F.pow(F.col("__n").cast("double"), F.lit(-0.2)))
    params = stats.join(grid, on=group_col)
    by_value = vals.groupBy(group_col, "__v").agg(F.count(F.lit(1)).alias("__w"))
    reach = F.lit(KERNEL_REACH) * F.col("__b")
    lo = F.greatest(F.ceil((F.col("__v") - reach - F.col("g0")) / F.col("step")), F.lit(0)).cast("int")
    hi = F.least(F.floor((F.col("__v") + reach - F.col("g0")) / F.col("step")), F.col("points") - 1).cast("int")
    spread = by_value.join(F.broadcast(params), on=group_col).withColumn("__lo", lo).withColumn("__hi", hi).filter(
        F.col("__lo") <= F.col("__hi")
    )
    contrib = spread.select(
        group_col, "__v", "__w", "__b", "__n", "g0", "step", F.explode(F.sequence("__lo", "__hi")).alias("point")
    ).withColumn("__x", F.col("g0") + F.col("point") * F.col("step"))
    term = F.col("__w") * F.exp(-F.pow(F.col("__x") - F.col("__v"), 2) / (2 * F.pow(F.col("__b"), 2)))
    summed = contrib.groupBy(group_col, "point").agg(F.sum(term).alias("__s"))
    full = params.select(group_col, "__n", "__b", "g0", "step", F.explode(F.sequence(F.lit(0), F.col("points") - 1)).alias("point"))
    out = full.join(summed, on=[group_col, "point"], how="left")
    norm = F.col("__n") * F.col("__b") * F.lit(math.sqrt(2 * math.pi))
    return out.select(
        group_col,
        F.col("point").cast("int").alias("point"),
        (F.col("g0") + F.col("point") * F.col("step")).alias("x"),
        (F.coalesce(F.col("__s"), F.lit(0.0)) / norm).alias("density"),
    )


def fixed_grid(spark: SparkSession, groups: Sequence[str], group_col: str, lo: float, hi: float, points: int) -> DataFrame:
    """The same evenly spaced grid from ``lo`` to ``hi`` for every group."""
    step = (hi - lo) / (points - 1)
    return spark.createDataFrame(
        [(g, float(lo), float(step), int(points)) for g in groups],
        f"{group_col} string, g0 double, step double, points int",
    )
