"""Shared building blocks of the named jobs: loading the census tables and
building the per-person tables they start from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlab.operators.integrate import integrate_compact, integrate_full
from cohortlab.sources.schemas import ALL_TABLES
from cohortlab.sources.tables import load_tables


def census_tables(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    """Lazy, schema-checked reads of every census table in ``base_dir``."""
    return load_tables(spark, base_dir, ALL_TABLES)


def wide_table(spark: SparkSession, base_dir: str, splits=("learn", "test")) -> DataFrame:
    """The wide per-person table of the requested splits."""
    return integrate_full(census_tables(spark, base_dir), splits)


def compact_table(spark: SparkSession, base_dir: str, splits=("learn", "test")) -> DataFrame:
    """The narrow per-person feature table of the requested splits."""
    return integrate_compact(census_tables(spark, base_dir), splits)


def learn_people(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct labelled person rows."""
    return census_tables(spark, base_dir)["learn_people"].distinct()
