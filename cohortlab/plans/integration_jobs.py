"""Integration jobs: build, validate and store the per-person tables, and
the data contracts that guard them."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.functions.codes import coerce_numeric as coerce_numeric_expr
from cohortlab.functions.codes import map_labels_from_table
from cohortlab.operators import contracts
from cohortlab.operators.columns import header_plan
from cohortlab.operators.columns import normalize_headers as rename_headers
from cohortlab.operators.joins import join_membership_flag
from cohortlab.operators.integrate import (
    integrate_coalesced as build_coalesced,
    integrate_compact as build_compact,
    integrate_full as build_full,
    person_base,
)
from cohortlab.plans.common import census_tables
from cohortlab.sources.schemas import PERSON_TABLES, SATELLITE_TABLES, SPLITS
from cohortlab.sources.tables import input_dir, read_table, stored_columns, write_snapshot

log = logging.getLogger("cohortlab.integration")

REQUIRED_PERSON_COLUMNS = ["primary_key", "Insee_code", "activity_type", "Occupation_42"]


def check_schema_parity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Learn and test person tables must agree on columns and types, learn
    having exactly one extra column, the label."""
    learn, test = (stored_columns(spark, base_dir, name) for name in PERSON_TABLES)
    return contracts.schema_parity(spark, learn, test)


def check_required_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which required columns each person table lacks."""
    t = {name: stored_columns(spark, base_dir, name) for name in PERSON_TABLES}
    required = {
        "learn_people": REQUIRED_PERSON_COLUMNS + ["target"],
        "test_people": REQUIRED_PERSON_COLUMNS,
    }
    return contracts.required_columns(spark, t, required)


def check_unique_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows beyond the first per key in every person and satellite table."""
    t = census_tables(spark, base_dir)
    return contracts.unique_key_reports({n: t[n] for n in PERSON_TABLES + SATELLITE_TABLES})


def check_key_leakage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Person keys present in both splits."""
    t = census_tables(spark, base_dir)
    return contracts.key_leakage(t["learn_people"], t["test_people"])


def check_row_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether the joins kept exactly one wide row per distinct person row."""
    t = census_tables(spark, base_dir)
    persons = person_base(t["learn_people"], "learn").unionByName(person_base(t["test_people"], "test"))
    return contracts.row_count_report(persons.select("split"), build_full(t))


def check_table_equality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the wide learn table, read it back and compare as multisets. Rows are matched one by one only when the
    fingerprints of the written and the stored table differ."""
    wide = build_full(census_tables(spark, base_dir), ("learn",))
    saved, same = contracts.write_verified(wide, input_dir(spark, base_dir, "snapshots", "wide_learn"))
    if same:
        return spark.createDataFrame(
            [(True, 0, 0, True)], "schema_equal boolean, only_saved bigint, only_original bigint, equal boolean"
        )
    return contracts.table_equality(wide, saved)


def integrate_full(spark: SparkSession, base_dir: str, strict: bool = True) -> DataFrame:
    """Build, validate and store the wide table of both splits.

    Validation: learn and test person columns must agree beyond the label
    (raises), repeated keys within a split and keys in both splits are
    logged as warnings. Each split is written as Parquet (a rerun
    replaces earlier output of the same folder), read back and compared with
    the built rows by their fingerprint.
    The returned table is the stored one."""
    if strict:
        contracts.require(check_schema_parity(spark, base_dir), "ok", "schema parity")
    t = census_tables(spark, base_dir)
    if strict:
        warn_of_keys(t["learn_people"], t["test_people"])
    return store_splits(spark, base_dir, "integrate_full", {split: build_full(t, (split,)) for split in SPLITS})


def store_splits(spark: SparkSession, base_dir: str, name: str, parts: Mapping[str, DataFrame]) -> DataFrame:
    """Write the table of each split, raise if what was stored differs, and return the stored tables stacked."""
    stored = []
    for split, wide in parts.items():
        saved, same = contracts.write_verified(wide, input_dir(spark, base_dir, name, split))
        if not same:
            raise contracts.ContractError(f"{name}: the stored {split} table differs from the one written")
        stored.append(saved)
    return stored[0].unionByName(stored[1])


def warn_of_keys(learn: DataFrame, test: DataFrame) -> None:
    """Log how many keys are repeated within a split, and how many are in both."""
    people = contracts.unique_key_reports({"learn_people": learn, "test_people": test})
    for row in people.filter("repeated_keys > 0").collect():
        log.warning("%s: %d keys have several rows", row["table_name"], row["repeated_keys"])
    if leaked := contracts.key_leakage(learn, test).count():
        log.warning("%d keys are in both learn and test", leaked)


def integrate_compact(spark: SparkSession, base_dir: str, strict: bool = True) -> DataFrame:
    """Build and store the narrow per-person feature table of both splits.

    Checks: the membership flag exists and learn carries the label (raise),
    and rows beyond one per distinct person row are reported."""
    t = census_tables(spark, base_dir)
    compact = build_compact(t)
    if strict:
        if "sport_member" not in compact.columns:
            raise contracts.ContractError("sport_member is missing")
        if "target" not in stored_columns(spark, base_dir, "learn_people").columns:
            raise contracts.ContractError("target is missing from learn")
    stored = []
    for split in ("learn", "test"):
        part = compact.filter(F.col("split") == split)
        saved = write_snapshot(part, input_dir(spark, base_dir, "integrate_compact", split))
        persons = person_base(t[f"{split}_people"], split).select("split")
        report = contracts.row_count_report(persons, saved)
        if strict:
            # Keys with several distinct satellite rows add rows; they are
            # kept whole and reported.
            for row in report.filter(~F.col("ok")).collect():
                log.warning("compact %s table has %d rows beyond its %d person rows", split, row["added"], row["person_rows"])
        stored.append(saved)
    return stored[0].unionByName(stored[1])


def integrate_coalesced(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-person table in which current and former job share columns."""
    return build_coalesced(census_tables(spark, base_dir))


def sport_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sport codes replaced by federation names; unmapped codes stay."""
    members = read_table(spark, base_dir, "sport_members").distinct()
    codes = read_table(spark, base_dir, "sport_codes")
    return map_labels_from_table(members, "Sports", codes, "Code", "Nom_federation").select(
        "primary_key", "Sports", "label"
    )


def normalize_headers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lookup headers shortened to their first word, with clash flags; a table
    with a clash is rejected."""
    codes = stored_columns(spark, base_dir, "sport_codes")
    cols = codes.columns
    rename_headers(codes)
    return spark.createDataFrame(header_plan(cols), "original string, normalized string, clash boolean")


def coerce_numeric(spark: SparkSession, base_dir: str, column: str = "POPULATION", secret_token: str = "s") -> DataFrame:
    """A raw text copy of a numeric column, cleaned back to numbers: the
    secrecy marker and unparsable text become NULL."""
    df = read_table(spark, base_dir, "commune_profiles")
    raw = F.col(column).cast("string")
    return df.select(
        "Insee_code",
        raw.alias("raw"),
        coerce_numeric_expr(raw, secret_token).alias("value"),
    )


COVERAGE_SATELLITES = ("current_jobs", "job_security", "retired_jobs", "pensions", "former_status", "sport_members")


def satellite_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per split and activity type (NULL its own group): persons, and how
    many of them have at least one row in each satellite. It shows where the
    gaps that the cohort imputers fill come from."""
    t = census_tables(spark, base_dir)
    persons = person_base(t["learn_people"], "learn").unionByName(person_base(t["test_people"], "test"))
    people = persons.select("split", "primary_key", "activity_type")
    for name in COVERAGE_SATELLITES:
        people = join_membership_flag(people, t[name], flag=f"has_{name}")
    return people.groupBy("split", "activity_type").agg(
        F.count(F.lit(1)).alias("persons"),
        *[F.sum(f"has_{name}").cast("bigint").alias(f"with_{name}") for name in COVERAGE_SATELLITES],
    )


SATELLITE_COVERAGE_SQL = f"""
WITH p AS (SELECT 'learn' AS split, primary_key, activity_type FROM (SELECT DISTINCT * FROM learn_people)
           UNION ALL SELECT 'test', primary_key, activity_type FROM (SELECT DISTINCT * FROM test_people))
SELECT split, activity_type, count(*) AS persons,
       {", ".join(f"count(*) FILTER (WHERE primary_key IN (SELECT primary_key FROM {n})) AS with_{n}" for n in COVERAGE_SATELLITES)}
FROM p GROUP BY split, activity_type
"""


CHECK_KEY_LEAKAGE_SQL = """
WITH a AS (SELECT primary_key, count(*) AS learn_rows FROM learn_people GROUP BY 1),
b AS (SELECT primary_key, count(*) AS test_rows FROM test_people GROUP BY 1)
SELECT a.primary_key, learn_rows, test_rows FROM a JOIN b ON a.primary_key = b.primary_key
"""

SPORT_LABELS_SQL = """
SELECT m.primary_key, m.Sports, coalesce(c.Nom_federation, m.Sports) AS label
FROM (SELECT DISTINCT primary_key, Sports FROM sport_members) m
LEFT JOIN sport_codes c ON m.Sports = c.Code
"""

CHECK_UNIQUE_KEY_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, sum(n) AS row_count, count(*) AS distinct_keys, sum(n) - count(*) AS extra_rows,
           count(*) FILTER (WHERE n > 1) AS repeated_keys, sum(x) AS exact_repeats, sum(n) - count(*) = 0 AS ok
    FROM (SELECT primary_key, sum(c) AS n, sum(c - 1) AS x FROM (SELECT *, count(*) AS c FROM {t} GROUP BY ALL) GROUP BY primary_key)"""
    for t in PERSON_TABLES + SATELLITE_TABLES
)
