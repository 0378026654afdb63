"""Codes that find no match in a lookup, and the code that was probably meant."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlab.operators.joins import bounded_broadcast


def plain_code(code: Column, leading_zeros: bool) -> Column:
    """A code without spaces at either end, a-z as A-Z, and on demand without leading zeros."""
    plain = F.translate(F.trim(code), string.ascii_lowercase, string.ascii_uppercase)
    return F.regexp_replace(plain, "^0+", "") if leading_zeros else plain


def unmatched_codes(
    table: DataFrame, column: str, lookup: DataFrame, code_column: str, leading_zeros: bool = False
) -> DataFrame:
    """(value, rows, suggested) for each value of a column that equals no code of the lookup.

    ``rows`` counts the table's distinct rows with the value. ``suggested`` is the lookup's code with the same plain form,
    the smallest if there are several, NULL if there is none; ``leading_zeros`` lets codes differ in them. Rows are counted
    per value before anything is joined, so that a frequent value weighs no more than a rare one."""
    values = table.distinct().filter(F.col(column).isNotNull()).groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("rows"))
    codes = lookup.select(F.col(code_column).alias("value")).filter("value is not null").distinct()
    unmatched = values.join(bounded_broadcast(codes), "value", "left_anti").withColumn("plain", plain_code(F.col("value"), leading_zeros))
    likely = codes.groupBy(plain_code(F.col("value"), leading_zeros).alias("plain")).agg(F.min("value").alias("suggested"))
    return unmatched.join(bounded_broadcast(likely), "plain", "left").select("value", "rows", "suggested")
