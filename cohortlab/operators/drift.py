"""How far the values of two parts of a table differ, column by column."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlab.sources.tables import stored_once

#: A number column's distinct values are dealt into this many ranges, so that no task has to sort all of them.
RANGES = 256


def split_drift(
    table: DataFrame, first: str, second: str, skip: Sequence[str] = (), categories: Sequence[str] = (), split: str = "split"
) -> DataFrame:
    """Compare two parts of a table, named by the values `first` and `second` of its column `split`.

    One row per column: the share of NULL cells in each part (NULL for a part without rows), the share of the second part's
    values that the first one never has, and the distance of the two distributions, from 0 to 1. It is the largest gap between
    the cumulative shares for numbers (Kolmogorov-Smirnov), and half the sum of all differences between the shares of a value
    for texts and for the number columns named in `categories`. Both are NULL if either part has no value.
    """
    columns = [f for f in table.schema.fields if f.name not in (*skip, split)]
    numbers = {f.name for f in columns if isinstance(f.dataType, T.NumericType)} - set(categories)

    def cell(name: str) -> F.Column:
        value = F.col(f"`{name}`")
        number, text = (value.cast("double"), F.lit(None)) if name in numbers else (F.lit(None), value.cast("string"))
        return F.struct(F.lit(name).alias("column_name"), number.cast("double").alias("number"), text.cast("string").alias("text"))

    cells = table.select(F.col(split).alias("part"), F.inline(F.array(*[cell(f.name) for f in columns])))
    rows_of = lambda part, name: F.count_if(F.col("part") == part).alias(name)
    counts = stored_once(
        cells.groupBy("column_name", "number", "text").agg(rows_of(first, "a"), rows_of(second, "b")), "value_counts"
    )
    there = F.col("number").isNotNull() | F.col("text").isNotNull()
    total = lambda condition, side: F.sum(F.when(condition, F.col(side)).otherwise(0))
    sizes = counts.groupBy("column_name").agg(
        F.sum("a").alias("a_rows"), F.sum("b").alias("b_rows"), total(there, "a").alias("a_values"), total(there, "b").alias("b_values"),
        total(there & (F.col("a") == 0), "b").alias("unseen"),
    )
    gap = F.abs(F.try_divide("a", "a_values") - F.try_divide("b", "b_values"))
    # one row per column, or per column and range: both are small whatever the table's size
    sized = lambda rows: rows.join(F.broadcast(sizes.select("column_name", "a_values", "b_values")), "column_name")
    texts = sized(counts.filter("text is not null")).groupBy("column_name").agg((F.sum(gap) / 2).alias("distance"))
    found = texts.unionByName(sized(_cumulated(counts.filter("number is not null"))).groupBy("column_name").agg(F.max(gap).alias("distance")))

    names = table.sparkSession.createDataFrame([(f.name,) for f in columns], "column_name string")
    both = (F.col("a_values") > 0) & (F.col("b_values") > 0)
    missing = lambda side: F.try_divide(F.col(f"{side}_rows") - F.col(f"{side}_values"), F.col(f"{side}_rows"))
    return names.join(F.broadcast(sizes), "column_name", "left").join(F.broadcast(found), "column_name", "left").select(
        "column_name", missing("a").alias(f"{first}_missing"), missing("b").alias(f"{second}_missing"),
        F.when(both, F.try_divide("unseen", "b_values")).alias(f"{second}_unseen"), F.when(both, F.col("distance")).alias("distance"),
    )


def _cumulated(counts: DataFrame) -> DataFrame:
    """Rows of both parts up to each value of a column. Ranges are cumulated first, then the values inside each."""
    borders = counts.groupBy("column_name").agg(F.percentile_approx("number", [i / RANGES for i in range(1, RANGES)], 10_000).alias("borders"))
    ranged = counts.join(F.broadcast(borders), "column_name").select(
        "column_name", "number", "a", "b", F.size(F.filter("borders", lambda border: border < F.col("number"))).alias("range")
    )
    before = Window.partitionBy("column_name").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranged.groupBy("column_name", "range").agg(F.sum("a").alias("a"), F.sum("b").alias("b")).select(
        "column_name", "range", *[F.coalesce(F.sum(side).over(before), F.lit(0)).alias(f"{side}_before") for side in "ab"]
    )
    upto = Window.partitionBy("column_name", "range").orderBy("number")
    return ranged.join(F.broadcast(starts), ["column_name", "range"]).select(
        "column_name", *[(F.col(f"{side}_before") + F.sum(side).over(upto)).alias(side) for side in "ab"]
    )
