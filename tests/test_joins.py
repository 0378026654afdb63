"""The key joins: the salted path for hot keys gives the same rows as a
plain left join, and lookups keep every left row."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from cohortlab.operators import joins
from cohortlab.operators.integrate import commune_table
from cohortlab.operators.joins import (
    _hot_keys,
    distinct_by_key,
    hot_key_count,
    join_coalesce,
    join_lookup,
    join_parts,
    join_satellite,
    left_join_by_key,
)
from cohortlab.plans.common import wide_table


def _people(spark):
    rows = [(k, f"p{k}") for k in range(1, 21)] + [(3, "p3b"), (None, "nobody"), (None, "nobody2"), (99, "alone")]
    return spark.createDataFrame(rows, "primary_key long, name string")


def _jobs(spark):
    rows = [(3, f"j3_{i}", float(i)) for i in range(50)]
    rows += [(7, f"j7_{i}", None) for i in range(12)]
    rows += [(k, f"j{k}", float(k)) for k in range(1, 15) if k not in (3, 7)]
    rows += [(None, "orphan", 1.0)] * 30
    return spark.createDataFrame(rows, "primary_key long, job string, pay double")


def _bag(df):
    return Counter(tuple(r) for r in df.collect())


def test_salted_left_join_matches_plain_join(spark):
    left, right = _people(spark), _jobs(spark)
    assert hot_key_count(right.filter(F.col("primary_key").isNotNull()), "primary_key", 5) == 2
    got = left_join_by_key(left, right, "primary_key", hot_rows=5)
    want = left.join(right, "primary_key", "left")
    assert _bag(got.select(*want.columns)) == _bag(want)
    # Key 3 has two left rows and fifty jobs: a hundred pairs.
    assert got.filter(F.col("primary_key") == 3).count() == 100


def test_salted_path_deals_hot_rows_over_salts(spark):
    right = _jobs(spark).filter(F.col("primary_key") == 3)
    salts = {r["primary_key"]: r["__salts"] for r in _hot_keys(right, "primary_key", 10).collect()}
    assert salts == {3: 5}
    left = _people(spark).filter(F.col("primary_key") == 3)
    salted = left_join_by_key(left, right, "primary_key", hot_rows=10)
    assert _bag(salted) == _bag(left.join(right, "primary_key", "left"))


def test_join_satellite_removes_repeats_and_keeps_unmatched(spark):
    left = _people(spark)
    right = _jobs(spark).unionByName(_jobs(spark))
    got = join_satellite(left, right)
    assert got.count() == left.join(_jobs(spark).distinct(), "primary_key", "left").count()
    assert got.filter(F.col("primary_key").isNull()).count() == 2


def test_join_coalesce_prefers_left_values(spark):
    left = spark.createDataFrame([(1, None), (2, 5.0), (3, None)], "primary_key long, pay double")
    right = spark.createDataFrame([(1, 7.0, "a"), (2, 9.0, "b")], "primary_key long, pay double, job string")
    got = {r.primary_key: (r.pay, r.job) for r in join_coalesce(left, right).collect()}
    assert got == {1: (7.0, "a"), 2: (5.0, "b"), 3: (None, None)}


def test_join_lookup_keeps_rows_and_ignores_null_codes(spark):
    left = spark.createDataFrame([(1, "A"), (2, None), (3, "Z")], "primary_key long, code string")
    codes = spark.createDataFrame([("A", "alpha"), ("A", "alpha"), (None, "none")], "code string, label string")
    got = {r.primary_key: r.label for r in join_lookup(left, codes, "code", "code", columns=["label"]).collect()}
    assert got == {1: "alpha", 2: None, 3: None}


def test_satellites_and_large_lookups_are_not_broadcast(spark, capsys):
    left, right = _people(spark), _jobs(spark)
    join_satellite(left, right).explain()
    join_lookup(left, right, "name", "job", columns=["pay"], max_broadcast_rows=5).explain()
    plans = capsys.readouterr().out
    assert plans.count("SortMergeJoin") == 2 and "BroadcastHashJoin" not in plans


def test_all_tables_of_a_join_chain_get_the_parts_of_the_largest(spark, monkeypatch):
    monkeypatch.setattr(joins, "PART_ROWS", 10)
    people = spark.range(200).select(F.col("id").alias("primary_key"), F.lit("p").alias("name"))
    jobs = spark.range(0, 200, 4).select(F.col("id").alias("primary_key"), F.lit("j").alias("job"))
    parts = join_parts([jobs, people])
    assert parts == 20 and join_parts([jobs]) == 5
    joined = join_satellite(distinct_by_key(people, parts=parts), jobs, parts=parts)
    assert joined.rdd.getNumPartitions() == 20
    assert joined.count() == 200 and joined.filter("job = 'j'").count() == 50


def test_parts_of_a_join_chain_are_not_merged(spark, monkeypatch):
    monkeypatch.setattr(joins, "PART_ROWS", 10)
    people = spark.range(60).select(F.col("id").alias("primary_key"), F.lit("p").alias("name"))
    jobs = spark.range(0, 60, 4).select(F.col("id").alias("primary_key"), F.lit("j").alias("job"))
    parts = join_parts([people, jobs])
    joined = join_satellite(distinct_by_key(people, parts=parts), jobs, parts=parts)
    assert joined.rdd.getNumPartitions() == 6 < int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert join_parts([people.limit(40)]) is None


def test_commune_lookups_are_shuffled_once(spark, capsys):
    communes = commune_table({
        "commune_locations": spark.createDataFrame([("a", 1.0, None), (None, 5.0, 5.0)], "Insee_code string, X double, Y double"),
        "commune_profiles": spark.createDataFrame(
            [("a", 10, "t", 1), ("b", 20, None, 2)], "Insee_code string, POPULATION long, ADM_TYPE string, DENSITY_CLASS long"
        ),
        "urban_areas": spark.createDataFrame([("c", "001", 3)], "CODGEO string, AAV2020 string, CATEAAV2020 long"),
    })
    communes.explain()
    assert capsys.readouterr().out.count("Exchange") == 1
    assert _bag(communes) == Counter([
        ("a", 1.0, None, 10, "t", 1, None, None, None),
        ("b", None, None, 20, None, 2, None, None, None),
        ("c", None, None, None, None, None, "c", "001", 3),
    ])


def test_job_columns_pass_the_joins_of_the_wide_table_as_one(spark, small_dir):
    def join_widths(plan):
        children = [plan.children().apply(i) for i in range(plan.children().size())]
        own = [plan.output().size()] if plan.nodeName() == "Join" else []
        return own + [width for child in children for width in join_widths(child)]

    wide = wide_table(spark, small_dir)
    assert len(wide.columns) > 45 and max(join_widths(wide._jdf.queryExecution().optimizedPlan())) < 35
