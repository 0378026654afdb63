"""How far the persons to be scored differ from those a model learns from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlab.operators.drift import split_drift
from cohortlab.operators.integrate import FULL_COLUMNS
from cohortlab.plans.common import wide_table
from cohortlab.plans.integration_sql import WIDE_TABLE_SQL
from cohortlab.sources.schemas import KEY, LABEL

#: Number columns of the wide table whose values are codes.
CODES = ("Categorie", "CATEAAV2020")
NUMBERS = (
    "AGE_2018", "Earnings_current", "WORKING_HOURS_current", "Earnings_retired", "WORKING_HOURS_retired", "RETIREMENT_AGE_retired",
    "RETIREMENT_INCOME", "CAREER_YEARS", "X", "Y", "POPULATION", "DENSITY_CLASS",
)


def check_split_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing cells, unseen values and the distance between learn and test persons, for every column of the wide table."""
    return split_drift(wide_table(spark, base_dir), "learn", "test", skip=(KEY, LABEL), categories=CODES)


def _column_drift_sql(column: str) -> str:
    """Missing, unseen and distance of one column. l, t: rows of a value; nl, nt: rows with any; cl, ct: rows up to it."""
    there = "FILTER (WHERE v IS NOT NULL)"
    distance = f"max(abs(cl / nl - ct / nt)) {there}" if column in NUMBERS else f"sum(abs(l / nl - t / nt)) {there} / 2"
    over = ", ".join(
        f"nullif(sum(CASE WHEN v IS NULL THEN 0 ELSE {s} END) OVER (), 0) AS n{s}, sum({s}) OVER (PARTITION BY v IS NULL ORDER BY v) AS c{s}"
        for s in "lt"
    )
    return f"""SELECT '{column}' AS column_name,
      coalesce(sum(l) FILTER (WHERE v IS NULL), 0) / nullif(sum(l), 0) AS learn_missing,
      coalesce(sum(t) FILTER (WHERE v IS NULL), 0) / nullif(sum(t), 0) AS test_missing,
      CASE WHEN max(nl) > 0 THEN coalesce(sum(t) FILTER (WHERE v IS NOT NULL AND l = 0), 0) / max(nt) END AS test_unseen,
      {distance} AS distance
    FROM (SELECT *, {over} FROM (SELECT {column} AS v, (count(*) FILTER (WHERE split = 'learn'))::DOUBLE AS l,
                                        (count(*) FILTER (WHERE split = 'test'))::DOUBLE AS t FROM w GROUP BY 1))"""


SPLIT_DRIFT_SQL = f"WITH w AS MATERIALIZED ({WIDE_TABLE_SQL}) " + " UNION ALL ".join(
    _column_drift_sql(column) for column in FULL_COLUMNS if column not in ("split", KEY, LABEL)
)
