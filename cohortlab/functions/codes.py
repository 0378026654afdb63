"""Scalar expressions over code columns."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def department_code(col) -> Column:
    """Department of a commune code: left-pad to 5 characters with 0 and keep
    the first 2 (``1004`` gives ``01``, ``2A004`` gives ``2A``). NULL stays NULL."""
    c = _c(col).cast("string")
    return F.when(c.isNull(), F.lit(None).cast("string")).otherwise(
        F.substring(F.lpad(c, 5, "0"), 1, 2)
    )


def code_prefix(col, n: int) -> Column:
    """Parent code by unpadded prefix: the first ``n`` characters as given."""
    return F.substring(_c(col), 1, n)


def code_from_digits(col, suffix: str = "0x") -> Column:
    """The digits of a code followed by a suffix (``csp_3_4`` gives ``340x``).
    NULL when the input is NULL or has no digit."""
    digits = F.regexp_replace(_c(col), "[^0-9]", "")
    return F.concat(F.nullif(digits, F.lit("")), F.lit(suffix))


def decimal_text(col, dtype=None) -> Column:
    """A code as text; floating codes that are whole numbers lose their
    fractional part (3.0 gives ``3``). NULL stays NULL."""
    c = _c(col)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        whole = c == F.floor(c)
        return F.when(whole, c.cast("bigint").cast("string")).otherwise(c.cast("string"))
    return c.cast("string")


def map_labels(col, mapping: Mapping[str, str]) -> Column:
    """Replace codes by labels from a small fixed mapping; unmapped codes stay."""
    if not mapping:
        return _c(col)
    pairs = []
    for k, v in mapping.items():
        pairs.extend([F.lit(k), F.lit(v)])
    return F.coalesce(F.try_element_at(F.create_map(*pairs), _c(col)), _c(col))


def map_labels_from_table(
    df: DataFrame,
    col: str,
    codes: DataFrame,
    code_col: str,
    label_col: str,
    out_col: str = "label",
) -> DataFrame:
    """Replace codes by labels from a code table joined on exact text.

    The code table must have unique codes; unmatched codes, and codes whose
    label is NULL, keep the code itself. Code tables are small and fixed per
    data set, so the join is broadcast by the optimiser when they fit."""
    lookup = codes.select(
        F.col(code_col).alias("__code"), F.col(label_col).alias("__label")
    ).dropDuplicates(["__code"])
    joined = df.join(lookup, df[col] == lookup["__code"], "left")
    return joined.withColumn(out_col, F.coalesce(F.col("__label"), F.col(col))).drop(
        "__code", "__label"
    )


def coerce_numeric(col, secret_token: str | None = "s") -> Column:
    """Text to DOUBLE: a secrecy marker and any unparsable text become NULL."""
    c = F.trim(_c(col).cast("string"))
    if secret_token is not None:
        c = F.nullif(c, F.lit(secret_token))
    return c.try_cast("double")


def log10_positive(col) -> Column:
    """Base-10 logarithm of positive values; NULL otherwise."""
    c = _c(col)
    return F.when(c > 0, F.log10(c))


def pow10(col) -> Column:
    return F.pow(F.lit(10.0), _c(col))
