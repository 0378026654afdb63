"""Hashing, ranks, folds, quantiles, modes and diagnostics on rows built
here, checked against direct Python computations."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortlab.functions.hashing import seeded_hash
from cohortlab.operators import diagnostics as dg
from cohortlab.operators.features import feature_roles
from cohortlab.operators.sampling import fold_ids, hash_rank, row_positions, split_roles
from cohortlab.operators.stats import exact_quantiles, group_modes


def _h(seed, key):
    return int(hashlib.md5(f"{seed}:{key}".encode()).hexdigest()[:8], 16)


def test_hash_vector(spark):
    assert spark.range(1).select(seeded_hash(7, F.lit(42))).first()[0] == 2903997543 == _h(7, 42)


def test_rank_does_not_depend_on_partitioning(spark):
    keys = list(range(1000, 1600)) + [1000, 1001]  # repeated keys on purpose
    df = spark.createDataFrame([(k,) for k in keys], "primary_key long")
    expected = sorted(set(keys), key=lambda k: (_h(7, k), k))
    for parts in (1, 7):
        got = {r.primary_key: r["rank"] for r in hash_rank(df.repartition(parts), seed=7, bucket_bits=4).collect()}
        assert [k for k, _ in sorted(got.items(), key=lambda kv: kv[1])] == expected


def test_split_and_folds(spark):
    df = spark.createDataFrame([(k,) for k in range(101)], "primary_key long")
    roles = split_roles(df).groupBy("role").count().collect()
    assert {r.role: r["count"] for r in roles} == {"validation": 21, "train": 80}
    sizes = [r["count"] for r in fold_ids(df, folds=(10,)).groupBy("fold10").count().collect()]
    assert max(sizes) - min(sizes) <= 1 and sum(sizes) == 101


def test_row_positions_are_a_permutation(spark):
    df = spark.createDataFrame([(k % 7, float(k)) for k in range(50)], "primary_key long, v double")
    pos = sorted(r.pos for r in row_positions(df, seed=3).collect())
    assert pos == list(range(50))


def test_exact_quantiles_match_numpy(spark):
    rng = np.random.default_rng(0)
    rows = [("a" if i % 3 else None, float(v)) for i, v in enumerate(rng.normal(size=301))]
    rows += [("b", 1.0), ("b", 2.0)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(5)
    got = {r.g: (r.n, r.q_0, r.q_1) for r in exact_quantiles(df, "v", [0.5, 0.95], ["g"]).collect()}
    for g in ("a", None, "b"):
        vals = np.array([v for gg, v in rows if gg == g])
        n, q50, q95 = got[g]
        assert n == len(vals)
        assert abs(q50 - np.quantile(vals, 0.5)) < 1e-12 and abs(q95 - np.quantile(vals, 0.95)) < 1e-12


def test_exact_quantiles_with_one_value_held_by_half_the_rows(spark):
    rng = np.random.default_rng(1)
    rows = [("a", 5.0)] * 600 + [("a", float(v)) for v in rng.normal(size=600)] + [("b", 5.0)] * 7
    df = spark.createDataFrame(rows, "g string, v double").repartition(6)
    got = {r.g: (r.n, r.q_0, r.q_1, r.q_2) for r in exact_quantiles(df, "v", [0.1, 0.5, 0.9], ["g"]).collect()}
    for g in ("a", "b"):
        vals = np.array([v for gg, v in rows if gg == g])
        n, *qs = got[g]
        assert n == len(vals)
        for q, p in zip(qs, (0.1, 0.5, 0.9)):
            assert abs(q - np.quantile(vals, p)) < 1e-12


@pytest.mark.parametrize("reuse", ["true", "false"])
def test_exact_quantiles_of_a_million_rows_do_not_depend_on_the_plan(spark, reuse):
    """A third of the rows share one value; the rest are nearly all distinct."""
    df = spark.range(0, 1_000_000, 1, 7).select(
        F.when(F.col("id") % 3 == 0, 0.25).otherwise(F.pmod(F.xxhash64("id"), F.lit(10_000_019)) / 1e7).alias("v")
    )
    probs = [0.0, 0.05, 0.31, 0.5, 0.95, 0.99, 1.0]
    before = spark.conf.get("spark.sql.exchange.reuse")
    spark.conf.set("spark.sql.exchange.reuse", reuse)
    try:
        n, *found = exact_quantiles(df, "v", probs).first()
    finally:
        spark.conf.set("spark.sql.exchange.reuse", before)
    assert n == 1_000_000
    assert np.allclose(found, np.quantile(df.toPandas()["v"], probs), rtol=0, atol=1e-12)


def test_outlier_bands_on_four_errors(spark):
    df = spark.createDataFrame([(float(e),) for e in (1, 2, 3, 10)], "abs_error double")
    th = dg.percentile_thresholds(df)
    p = th.first()
    assert abs(p.p95 - 8.95) < 1e-12 and abs(p.p99 - 9.79) < 1e-12
    bands = {r.abs_error: r.outlier_category for r in dg.band_outliers(df, th).collect()}
    assert bands == {1.0: "normal", 2.0: "normal", 3.0: "normal", 10.0: "extreme_outlier"}


def test_residual_percentage_is_null_at_zero(spark):
    df = spark.createDataFrame([(0.0, 2.0)], "actual double, predicted double")
    r = dg.residual_columns(df).first()
    assert (r.residual, r.abs_error, r.pct_error) == (-2.0, 2.0, None)


def test_group_modes_ties_take_smallest(spark):
    df = spark.createDataFrame(
        [("g", "b", 2.0), ("g", "a", 1.0), ("g", "b", 1.0), ("g", "a", 2.0), ("h", None, None)],
        "k string, s string, x double",
    )
    got = {r.k: (r.s, r.x) for r in group_modes(df, ["s", "x"], ["k"]).collect()}
    assert got["g"] == ("a", 1.0)


def test_feature_roles_force_codes(spark):
    schema = spark.createDataFrame([], "split string, primary_key long, target double, a string, Categorie long, b double").schema
    roles = {c: r for c, r, _ in feature_roles(schema)}
    assert roles == {"split": "split", "primary_key": "key", "target": "label", "a": "categorical", "Categorie": "categorical", "b": "numeric"}


def test_ordered_prefix_takes_rows_in_hash_order(spark):
    from cohortlab.operators.sampling import ordered_prefix

    rows = [(k % 40, float(k)) for k in range(100)]  # repeated keys on purpose
    df = spark.createDataFrame(rows, "primary_key long, v double")
    small = {r.v for r in ordered_prefix(df, 0.1).collect()}
    large = {r.v for r in ordered_prefix(df, 0.55).collect()}
    assert len(small) == 10 and len(large) == 55 and small <= large


def test_rows_of_a_group_do_not_meet_in_one_task(spark, capsys):
    """Figures of groups are sent to the rows, even where Spark would not broadcast by itself."""
    df = spark.createDataFrame([("a", float(i)) for i in range(50)] + [(None, 1.0)], "g string, v double")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        quantiles = exact_quantiles(df, "v", [0.5], ["g"])
        quantiles.explain()
        assert {r.g: r.q_0 for r in quantiles.collect()} == {"a": 24.5, None: 1.0}
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "SortMergeJoin" not in capsys.readouterr().out
