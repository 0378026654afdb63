"""Queries without an exact SQL statement, checked against brute-force
pandas computations or the bounds they promise, on the smallest data set."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pytest

from cohortlab.operators.profile import missing_by_group
from cohortlab.plans import diagnostic_jobs, imputation_jobs, integration_jobs, profile_jobs
from tests.oracle import duck
from cohortlab.plans.integration_sql import WIDE_TABLE_SQL


def _pd(base, table):
    return pd.read_parquet(os.path.join(base, f"{table}.parquet"))


def test_check_unique_key(spark, small_dir):
    got = {r.table_name: r for r in integration_jobs.check_unique_key(spark, small_dir).collect()}
    for t in ("learn_people", "current_jobs", "sport_members"):
        df = _pd(small_dir, t)
        counts = df.groupby("primary_key").size()
        r = got[t]
        assert r.row_count == len(df) and r.distinct_keys == len(counts)
        assert r.extra_rows == len(df) - len(counts) and r.repeated_keys == int((counts > 1).sum())
        assert r.exact_repeats == int(df.duplicated().sum())
        assert r.ok == (r.extra_rows == 0)


def test_key_leakage_and_required_columns(spark, small_dir):
    learn, test = _pd(small_dir, "learn_people"), _pd(small_dir, "test_people")
    both = set(learn.primary_key) & set(test.primary_key)
    got = integration_jobs.check_key_leakage(spark, small_dir).collect()
    assert {r.primary_key for r in got} == both
    for r in got:
        assert r.learn_rows == int((learn.primary_key == r.primary_key).sum())
    req = integration_jobs.check_required_columns(spark, small_dir).collect()
    assert len(req) == 9 and all(r.present for r in req)


def test_schema_parity_and_row_count(spark, small_dir):
    rows = integration_jobs.check_schema_parity(spark, small_dir).collect()
    assert all(r.ok for r in rows)
    assert [r.column_name for r in rows if r.status != "same"] == ["target"]
    rc = {r.split: r for r in integration_jobs.check_row_count(spark, small_dir).collect()}
    con = duck(small_dir)
    wide = con.execute(f"SELECT split, count(*) FROM ({WIDE_TABLE_SQL}) GROUP BY 1").fetchall()
    for split, n in wide:
        assert rc[split].wide_rows == n and rc[split].added == n - rc[split].person_rows


def test_table_equality(spark, small_dir):
    r = integration_jobs.check_table_equality(spark, small_dir).first()
    assert r.schema_equal and r.equal and r.only_saved == 0 and r.only_original == 0


def test_profile_table(spark, small_dir):
    con = duck(small_dir)
    wide = con.execute(f"SELECT * FROM ({WIDE_TABLE_SQL}) WHERE split = 'learn'").df()
    got = {r.column_name: r for r in profile_jobs.profile_table(spark, small_dir).collect()}
    assert list(got) == list(wide.columns) or set(got) == set(wide.columns)
    total = 0
    for i, c in enumerate(wide.columns):
        miss = int(wide[c].isna().sum())
        total += miss
        assert got[c].missing == miss and got[c].position == i and got[c].rows == len(wide)
    assert all(r.total_missing == total and r.columns == len(wide.columns) for r in got.values())


def test_approx_cardinality_within_bound(spark, small_dir):
    con = duck(small_dir)
    wide = con.execute(f"SELECT * EXCLUDE (split) FROM ({WIDE_TABLE_SQL})").df()
    got = {r.column_name: r.approx_distinct for r in profile_jobs.approx_cardinality(spark, small_dir).collect()}
    for c in wide.columns:
        exact = wide[c].dropna().astype(str).nunique()
        assert abs(got[c] - exact) <= 0.05 * exact, c


def test_approx_error_percentiles_rank_bounds(spark, small_dir):
    res = diagnostic_jobs.residual_table(spark, small_dir).toPandas()
    err, n = res.abs_error.to_numpy(), len(res)
    for r in diagnostic_jobs.approx_error_percentiles(spark, small_dir).collect():
        q = r.q / 100
        assert (err < r.value).sum() <= (q + 0.001) * n and (err <= r.value).sum() >= (q - 0.001) * n
        assert r.above == int((err > r.value).sum())


def test_normalize_headers_and_coerce(spark, small_dir):
    rows = integration_jobs.normalize_headers(spark, small_dir).collect()
    assert [r.original for r in rows] == ["Code", "Categorie", "Nom_federation", "Nom_categorie"]
    assert not any(r.clash for r in rows)
    from cohortlab.operators.columns import header_plan

    assert header_plan([" Nom  fédération", "Nom catégorie"]) == [
        (" Nom  fédération", "Nom", True), ("Nom catégorie", "Nom", True)
    ]
    out = integration_jobs.coerce_numeric(spark, small_dir).toPandas()
    prof = _pd(small_dir, "commune_profiles")
    assert len(out) == len(prof)
    assert (out.value.dropna() == out.raw.dropna().astype(float)).all()


def test_coerce_numeric_expression(spark):
    from cohortlab.functions.codes import coerce_numeric

    # Made-up raw cells: a secrecy marker, text, a number with spaces, a gap.
    df = spark.createDataFrame([("s",), ("abc",), (" 12.5 ",), (None,)], "raw string")
    assert [r[0] for r in df.select(coerce_numeric("raw")).collect()] == [None, None, 12.5, None]


def test_impute_all_cohorts_keeps_observed_cells(spark, small_dir):
    from cohortlab.plans.common import wide_table

    before = wide_table(spark, small_dir).toPandas().sort_values(["split", "primary_key"]).reset_index(drop=True)
    after = imputation_jobs.impute_all_cohorts(spark, small_dir).toPandas()
    assert len(after) == len(before)
    missing = missing_by_group(
        imputation_jobs.impute_all_cohorts(spark, small_dir)
    ).toPandas()
    assert (missing.missing <= missing.rows).all()
    # Rule cells: every retired farmer's former job code is filled.
    rf = after[(after.activity_type == "type2_1") & after.Occupation_42.fillna("").str.startswith("csp_7_1")]
    assert rf.job_desc_retired.notna().all()
