"""Reproducible splits, folds and exact samples.

Every draw is a function of the key alone: keys are ordered by the seeded
hash ``h(seed, key)`` and then by key, so results never depend on row order,
partitioning or the number of executors.

A global rank in that order is computed without a single-task window: keys
are bucketed by the high bits of their hash (the hash is uniform, so buckets
are balanced and a hot key cannot exist among distinct keys), ranked within
their bucket, and shifted by the cumulative size of the earlier buckets. The
table of bucket sizes has at most ``2^bucket_bits`` rows, a bound that does
not grow with the data, so it is broadcast.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.functions.hashing import seeded_hash

DEFAULT_BUCKET_BITS = 12


def hash_rank(
    df: DataFrame,
    key: str = "primary_key",
    seed: int = 7,
    bucket_bits: int = DEFAULT_BUCKET_BITS,
    rank_col: str = "rank",
    total_col: str | None = "n_keys",
) -> DataFrame:
    """Distinct keys of ``df`` with their 0-based rank in (h(seed, key), key)
    order and, optionally, the number of distinct keys."""
    if not 1 <= bucket_bits <= 32:
        raise ValueError("bucket_bits must be between 1 and 32")
    keys = (
        df.select(key)
        .distinct()
        .withColumn("__h", seeded_hash(seed, key))
        .withColumn("__b", F.shiftright(F.col("__h"), 32 - bucket_bits))
    )
    sizes = keys.groupBy("__b").agg(F.count(F.lit(1)).alias("__size"))
    before = Window.orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "__b",
        F.coalesce(F.sum("__size").over(before), F.lit(0)).alias("__offset"),
        F.sum("__size").over(Window.partitionBy()).alias("__total"),
    )
    within = Window.partitionBy("__b").orderBy("__h", key)
    ranked = keys.withColumn("__r", F.row_number().over(within) - 1).join(
        F.broadcast(offsets), on="__b", how="inner"
    )
    cols = [F.col(key), (F.col("__r") + F.col("__offset")).cast("bigint").alias(rank_col)]
    if total_col:
        cols.append(F.col("__total").cast("bigint").alias(total_col))
    return ranked.select(*cols)


def row_positions(
    df: DataFrame,
    key: str = "primary_key",
    seed: int = 0,
    bucket_bits: int = DEFAULT_BUCKET_BITS,
    pos_col: str = "pos",
) -> DataFrame:
    """Every row of ``df`` with its 0-based position in (h(seed, key), key,
    row hash) order: a seeded permutation of the rows, repeated keys
    included. Identical rows are interchangeable, so ties among them do not
    change any result."""
    cols = [F.col(f"`{c}`") for c in df.columns]
    rows = (
        df.withColumn("__h", seeded_hash(seed, key))
        .withColumn("__t", F.xxhash64(*cols))
        .withColumn("__b", F.shiftright(F.col("__h"), 32 - bucket_bits))
    )
    sizes = rows.groupBy("__b").agg(F.count(F.lit(1)).alias("__size"))
    before = Window.orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("__b", F.coalesce(F.sum("__size").over(before), F.lit(0)).alias("__offset"))
    within = Window.partitionBy("__b").orderBy("__h", key, "__t")
    ranked = rows.withColumn("__r", F.row_number().over(within) - 1).join(F.broadcast(offsets), on="__b")
    return ranked.withColumn(pos_col, (F.col("__r") + F.col("__offset")).cast("bigint")).drop(
        "__h", "__t", "__b", "__r", "__offset"
    )


def split_roles(
    df: DataFrame,
    key: str = "primary_key",
    seed: int = 7,
    validation_fraction: float = 0.2,
    bucket_bits: int = DEFAULT_BUCKET_BITS,
) -> DataFrame:
    """``role`` per distinct key: the first ceil(fraction x n) keys in hash
    order are ``validation``, the rest ``train``."""
    r = hash_rank(df, key, seed, bucket_bits)
    cut = ceil_fraction("n_keys", validation_fraction)
    return r.select(
        key, F.when(F.col("rank") < cut, F.lit("validation")).otherwise(F.lit("train")).alias("role")
    )


def fold_ids(
    df: DataFrame,
    key: str = "primary_key",
    seed: int = 42,
    folds: tuple[int, ...] = (5, 10),
    bucket_bits: int = DEFAULT_BUCKET_BITS,
) -> DataFrame:
    """``fold<k>`` = rank mod k per distinct key: shuffled folds whose sizes
    differ by at most one."""
    r = hash_rank(df, key, seed, bucket_bits, total_col=None)
    return r.select(key, *[(F.col("rank") % k).cast("int").alias(f"fold{k}") for k in folds])


def exact_sample_keys(
    df: DataFrame,
    n: int,
    key: str = "primary_key",
    seed: int = 42,
    bucket_bits: int = DEFAULT_BUCKET_BITS,
) -> DataFrame:
    """Exactly ``n`` distinct keys without replacement (all when fewer)."""
    r = hash_rank(df, key, seed, bucket_bits, total_col=None)
    return r.filter(F.col("rank") < n).select(key)


def ordered_prefix(
    df: DataFrame,
    fraction: float,
    key: str = "primary_key",
    seed: int = 7,
    bucket_bits: int = DEFAULT_BUCKET_BITS,
) -> DataFrame:
    """The first floor(fraction x m) of the m rows in (h(seed, key), key)
    order; prefixes of growing fractions are nested."""
    p, q = _ratio(fraction)
    n = (df.count() * p) // q
    return row_positions(df, key, seed, bucket_bits, "__pos").filter(F.col("__pos") < n).drop("__pos")


def _ratio(fraction: float) -> tuple[int, int]:
    r = Fraction(fraction).limit_denominator(1_000_000)
    return r.numerator, r.denominator


def ceil_fraction(n_col: str, fraction: float):
    """ceil(n x fraction) for an integer column, in exact integer arithmetic."""
    p, q = _ratio(fraction)
    return F.expr(f"(`{n_col}` * {p} + {q - 1}) div {q}")


def floor_fraction(n_col: str, fraction: float):
    """floor(n x fraction) for an integer column, in exact integer arithmetic."""
    p, q = _ratio(fraction)
    return F.expr(f"(`{n_col}` * {p}) div {q}")
