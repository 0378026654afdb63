"""Reproducible sampling jobs over labelled persons."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlab.operators.sampling import exact_sample_keys, fold_ids, split_roles
from cohortlab.plans.common import learn_people

VALIDATION_SEED = 7
FOLD_SEED = 42
SAMPLE_SEED = 42
SAMPLE_SIZE = 15_000


def split_train_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    """80/20 train/validation role per labelled key."""
    return split_roles(learn_people(spark, base_dir), seed=VALIDATION_SEED, validation_fraction=0.2)


def assign_folds(spark: SparkSession, base_dir: str) -> DataFrame:
    """5-fold and 10-fold assignment per labelled key."""
    return fold_ids(learn_people(spark, base_dir), seed=FOLD_SEED, folds=(5, 10))


def sample_exact(spark: SparkSession, base_dir: str, n: int = SAMPLE_SIZE) -> DataFrame:
    """Exactly n labelled keys drawn without replacement."""
    return exact_sample_keys(learn_people(spark, base_dir), n, seed=SAMPLE_SEED)


def hash_sql(seed: int, key: str = "primary_key") -> str:
    """h(seed, key) in DuckDB."""
    return f"CAST('0x' || substr(md5('{seed}:' || CAST({key} AS VARCHAR)), 1, 8) AS BIGINT)"


# Rank of every distinct labelled key in validation-hash order.
ROLES_SQL = f"""
SELECT primary_key, CASE WHEN rk < (n + 4) // 5 THEN 'validation' ELSE 'train' END AS role
FROM (SELECT primary_key,
             row_number() OVER (ORDER BY {hash_sql(VALIDATION_SEED)}, primary_key) - 1 AS rk,
             count(*) OVER () AS n
      FROM (SELECT DISTINCT primary_key FROM learn_people))
"""

SPLIT_TRAIN_VALIDATION_SQL = ROLES_SQL

ASSIGN_FOLDS_SQL = f"""
SELECT primary_key, CAST(rk % 5 AS INTEGER) AS fold5, CAST(rk % 10 AS INTEGER) AS fold10
FROM (SELECT primary_key, row_number() OVER (ORDER BY {hash_sql(FOLD_SEED)}, primary_key) - 1 AS rk
      FROM (SELECT DISTINCT primary_key FROM learn_people))
"""

SAMPLE_EXACT_SQL = f"""
SELECT primary_key
FROM (SELECT primary_key, row_number() OVER (ORDER BY {hash_sql(SAMPLE_SEED)}, primary_key) - 1 AS rk
      FROM (SELECT DISTINCT primary_key FROM learn_people))
WHERE rk < {SAMPLE_SIZE}
"""
