"""Distributed statistics: exact quantiles, modes and medians per group.

Exact quantiles bracket each wanted position with two approximate percentiles,
count the rows below the bracket, and rank only the distinct values inside it.
The result does not depend on how rows are spread over tasks or on which steps
Spark runs twice, and no task holds a group's rows: figures of groups go to the
rows, not the rows of a group to one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.operators.joins import bounded_broadcast
from cohortlab.sources.tables import stored_once

# Approximate percentiles are off by at most 1 / ACCURACY of a group's rows.
ACCURACY = 5000


def join_null_safe(left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``on`` in which NULL keys match each other (groups may
    be NULL); the right copies of the key columns are dropped."""
    on = list(on)
    if not on:
        # Without keys the right side is one aggregated row (a global
        # statistic): broadcast it, so the left side never moves.
        one = F.broadcast(right.withColumn("__one", F.lit(1)))
        return left.withColumn("__one", F.lit(1)).join(one, "__one", how).drop("__one")
    r = right.select(*[F.col(f"`{c}`").alias(f"__r_{c}") if c in on else F.col(f"`{c}`") for c in right.columns])
    cond = None
    for c in on:
        e = left[f"`{c}`"].eqNullSafe(r[f"__r_{c}"])
        cond = e if cond is None else cond & e
    out = left.join(r, cond, how)
    if how in ("full", "outer", "full_outer"):
        out = out.withColumns({c: F.coalesce(F.col(f"`{c}`"), F.col(f"__r_{c}")) for c in on})
    return out.drop(*[f"__r_{c}" for c in on])


def join_group_figures(rows: DataFrame, figures: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Rows with the figures of their group (NULL is a group too). The figures,
    one row per group, are stored, counted and broadcast if they are few: a
    shuffle by group would put all rows of a large group into one task."""
    return join_null_safe(rows, bounded_broadcast(stored_once(figures, "group_figures")) if groups else figures, groups)


def exact_quantiles(
    df: DataFrame,
    value_col: str,
    probs: Sequence[float],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Quantiles with linear interpolation between order statistics (the
    usual type-7 definition) of the non-NULL values, per group.

    Returns one row per group that has values, with the group columns, ``n``
    and one column ``q_<i>`` per requested probability, in order."""
    groups = list(group_cols)
    vals = df.select(*groups, F.col(value_col).cast("double").alias("__v")).filter(F.col("__v").isNotNull())
    # The margin also covers the step from one order statistic to the next.
    margin = 3 / ACCURACY
    bounds = [min(1.0, max(0.0, p + side)) for p in probs for side in (-margin, margin)]
    brackets = vals.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("__v", [float(b) for b in bounds], ACCURACY).alias("__b"),
        F.min("__v").alias("__min"),
        F.max("__v").alias("__max"),
    )
    # Small groups have no room for a margin in ranks: their bracket is the whole range.
    whole = F.col("n") < 4 * ACCURACY
    spans = [
        F.struct(
            F.lit(i).alias("i"),
            F.when(whole | F.lit(bounds[2 * i] == 0.0), F.col("__min")).otherwise(F.col("__b")[2 * i]).alias("lo"),
            F.when(whole | F.lit(bounds[2 * i + 1] == 1.0), F.col("__max")).otherwise(F.col("__b")[2 * i + 1]).alias("hi"),
            ((F.col("n") - 1) * F.lit(float(p))).alias("at"),
        )
        for i, p in enumerate(probs)
    ]
    brackets = brackets.select(*groups, "n", F.array(*spans).alias("__spans"))
    placed = join_group_figures(vals, brackets, groups).select(*groups, "n", "__v", F.explode("__spans").alias("__s"))
    # Rows below a bracket are only counted: they share the value NULL.
    counts = (
        placed.filter(F.col("__v") <= F.col("__s.hi"))
        .select(*groups, "n", "__s.i", "__s.at", F.when(F.col("__v") >= F.col("__s.lo"), F.col("__v")).alias("__v"))
        .groupBy(*groups, "n", "i", "at", "__v")
        .agg(F.count(F.lit(1)).alias("__rows"))
    )
    upto = Window.partitionBy(*groups, "i").orderBy(F.asc_nulls_first("__v"))
    ranked = counts.withColumn("__end", F.sum("__rows").over(upto))

    def value_at(position):
        """The value whose rows cover a position, counted from 0."""
        return F.min(F.when(F.col("__end") > position, F.col("__v")))

    found = ranked.groupBy(*groups, "n", "i", "at").agg(
        value_at(F.floor("at")).alias("__lo"), value_at(F.ceil("at")).alias("__hi")
    )
    value = F.col("__lo") + (F.col("at") - F.floor("at")) * (F.col("__hi") - F.col("__lo"))
    return found.groupBy(*groups, "n").agg(
        *[F.max(F.when(F.col("i") == i, value)).alias(f"q_{i}") for i in range(len(probs))]
    )


def exact_median(df: DataFrame, value_col: str, group_cols: Sequence[str] = ()) -> DataFrame:
    """Median per group (mean of the two middle values when even)."""
    return exact_quantiles(df, value_col, [0.5], group_cols).withColumnRenamed("q_0", "median")


def _modes_of_type(df: DataFrame, value_cols: Sequence[str], groups: list[str], cast: str) -> DataFrame:
    stacked = df.select(
        *groups,
        F.explode(
            F.array(
                *[F.struct(F.lit(c).alias("__c"), F.col(f"`{c}`").cast(cast).alias("__v")) for c in value_cols]
            )
        ).alias("__s"),
    ).select(*groups, "__s.__c", "__s.__v")
    counts = stacked.filter(F.col("__v").isNotNull()).groupBy(*groups, "__c", "__v").count()
    best = counts.groupBy(*groups, "__c").agg(
        F.min(F.struct((-F.col("count")).alias("k"), F.col("__v").alias("v"))).alias("__best")
    )
    return best.groupBy(*groups).agg(
        *[F.max(F.when(F.col("__c") == c, F.col("__best.v"))).alias(c) for c in value_cols]
    )


def group_modes(
    df: DataFrame, value_cols: Sequence[str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Most frequent non-NULL value of each column per group, ties broken by
    the smallest value (byte order for text, numeric order for numbers);
    NULL when a group has no value.

    Works in long form: one partial aggregation of (group, column, value)
    counts per type family, then the winner per (group, column); no group's
    values are ever held together in one task. Groups without any value of
    any column are absent."""
    groups = list(group_cols)
    types = {f.name: f.dataType for f in df.schema.fields}
    text = [c for c in value_cols if types[c].typeName() == "string"]
    nums = [c for c in value_cols if c not in text]
    parts = []
    if text:
        parts.append(_modes_of_type(df, text, groups, "string"))
    if nums:
        parts.append(_modes_of_type(df, nums, groups, "double"))
    out = parts[0]
    for p in parts[1:]:
        out = join_null_safe(out, p, groups, "full")
    return out.select(*groups, *[F.col(f"`{c}`").cast(types[c]).alias(c) for c in value_cols])
