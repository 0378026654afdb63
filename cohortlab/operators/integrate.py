"""Build per-person tables from the person, satellite and lookup tables.

Three layouts exist:

* ``integrate_full``      - the wide table: six satellites (job tables
  suffixed ``_current`` / ``_retired`` and enriched with the job-code
  hierarchy) and three commune lookups;
* ``integrate_compact``   - a narrow feature table with a sport-membership
  flag and a department code;
* ``integrate_coalesced`` - current and former job share columns, the
  current value winning.

All joins are left joins, so every distinct person row survives; a person
with several distinct rows in one satellite gets one row per combination.
Same-key joins are kept adjacent so the person table is shuffled on
``primary_key`` once and later joins reuse that partitioning. The commune
lookups come first, while person rows are narrow, as one table that is
broadcast only if it is small.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.functions.codes import department_code
from cohortlab.operators.columns import select_by_pattern, suffix_columns
from cohortlab.operators.joins import (
    distinct_by_key,
    join_coalesce,
    join_lookup,
    join_membership_flag,
    join_parts,
    join_satellite,
)
from cohortlab.sources.schemas import KEY, LABEL, PEOPLE_COLUMNS, SATELLITE_TABLES

PERSON_COLUMNS = [name for name, _ in PEOPLE_COLUMNS]

JOB_FIELDS = [
    "job_desc",
    "Earnings",
    "WORKING_HOURS",
    "Work_condition",
    "terms_of_emp",
    "OCCUPATIONAL_STATUS",
    "ECONOMIC_SECTOR",
    "EMPLOYER_TYPE",
    "Job_dep",
    "Employee_count",
]

CURRENT = "_current"
RETIRED = "_retired"


def person_rows(people: DataFrame, split: str) -> DataFrame:
    """Person rows with ``split`` first and ``target`` (NULL when the split
    has no label) after the person columns."""
    label = F.col(LABEL) if LABEL in people.columns else F.lit(None).cast("double")
    return people.select(F.lit(split).alias("split"), *[F.col(c) for c in PERSON_COLUMNS], label.alias(LABEL))


def person_base(people: DataFrame, split: str) -> DataFrame:
    """Distinct person rows of one split."""
    return person_rows(distinct_by_key(people, KEY), split)


def stacked_persons(
    t: Mapping[str, DataFrame], splits: Sequence[str], satellites: Sequence[DataFrame]
) -> tuple[DataFrame, int | None]:
    """Distinct person rows of several splits, and the number of parts they
    share with the satellites to be joined (see ``join_parts``)."""
    persons = reduce(DataFrame.unionByName, [person_rows(t[f"{s}_people"], s) for s in splits])
    parts = join_parts([persons, *satellites], KEY)
    return distinct_by_key(persons, KEY, parts), parts


def satellites_of(t: Mapping[str, DataFrame]) -> list[DataFrame]:
    return [t[name] for name in SATELLITE_TABLES]


def job_with_codes(jobs: DataFrame, job_codes: DataFrame, suffix: str, parts: int | None = None) -> DataFrame:
    """A job satellite with the ``N3``/``N2``/``N1`` hierarchy of its job code,
    every non-key column suffixed."""
    enriched = join_lookup(
        distinct_by_key(jobs, KEY, parts), job_codes, "job_desc", "N3", columns=["N2", "N1"], keep_right_key=True
    )
    ordered = enriched.select(
        *[c for c in jobs.columns], "N3", "N2", "N1"
    )
    return suffix_columns(ordered, suffix)


def sport_with_category(sport_members: DataFrame, sport_codes: DataFrame, parts: int | None = None) -> DataFrame:
    """Sport memberships with the federation category of their code."""
    return join_lookup(distinct_by_key(sport_members, KEY, parts), sport_codes, "Sports", "Code", columns=["Categorie"])


def commune_table(t: Mapping[str, DataFrame]) -> DataFrame:
    """The three commune lookups side by side, one row per commune code. They
    are stacked and grouped by code once, with the columns of each as one."""
    lookups = {
        "__location": t["commune_locations"].select(F.col("Insee_code").alias("commune"), F.struct("X", "Y").alias("__location")),
        "__profile": t["commune_profiles"].select(
            F.col("Insee_code").alias("commune"), F.struct("POPULATION", "ADM_TYPE", "DENSITY_CLASS").alias("__profile")
        ),
        "__area": t["urban_areas"].select(
            F.col("CODGEO").alias("commune"), F.struct("CODGEO", "AAV2020", "CATEAAV2020").alias("__area")
        ),
    }
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), lookups.values())
    rows = stacked.filter(F.col("commune").isNotNull()).groupBy("commune")
    return rows.agg(*[F.first(name, ignorenulls=True).alias(name) for name in lookups]).select(
        "commune", *[f"{name}.*" for name in lookups]
    )


def packed(df: DataFrame, name: str) -> DataFrame:
    """The key, and all other columns as the fields of one column."""
    return df.select(KEY, F.struct(*[c for c in df.columns if c != KEY]).alias(name))


def widen(persons: DataFrame, t: Mapping[str, DataFrame], parts: int | None = None) -> DataFrame:
    """Distinct person rows with the columns of all lookups and satellites.

    Each join copies all columns that it has so far. The many job columns go
    through the joins as one column per table and are taken apart at the end:
    the code that Spark generates for a join stays small enough for the JVM to
    compile."""
    df = join_lookup(persons, commune_table(t), "Insee_code", "commune")
    current = job_with_codes(t["current_jobs"], t["job_codes"], CURRENT, parts)
    retired = job_with_codes(t["retired_jobs"], t["job_codes"], RETIRED, parts)
    df = join_satellite(df, packed(current, "__current"), distinct=False, source=t["current_jobs"])
    df = join_satellite(df, t["job_security"], parts=parts)
    df = join_satellite(df, packed(retired, "__retired"), distinct=False, source=t["retired_jobs"])
    df = join_satellite(df, t["pensions"], parts=parts)
    df = join_satellite(df, t["former_status"], parts=parts)
    df = join_satellite(
        df, sport_with_category(t["sport_members"], t["sport_codes"], parts), distinct=False, source=t["sport_members"]
    )
    return df.select("*", "__current.*", "__retired.*").select(*FULL_COLUMNS)


def full_for_split(people: DataFrame, split: str, t: Mapping[str, DataFrame]) -> DataFrame:
    """The wide table of one split."""
    return widen(person_base(people, split), t)


FULL_COLUMNS = (
    ["split", KEY]
    + PERSON_COLUMNS[1:]
    + [LABEL]
    + [f"{c}{CURRENT}" for c in JOB_FIELDS]
    + [f"N3{CURRENT}", f"N2{CURRENT}", f"N1{CURRENT}"]
    + ["JOB_SECURITY"]
    + [f"{c}{RETIRED}" for c in JOB_FIELDS]
    + [f"RETIREMENT_AGE{RETIRED}", f"N3{RETIRED}", f"N2{RETIRED}", f"N1{RETIRED}"]
    + ["RETIREMENT_INCOME", "FORMER_STATUS", "CAREER_YEARS", "Sports", "Categorie"]
    + ["X", "Y", "POPULATION", "ADM_TYPE", "DENSITY_CLASS", "CODGEO", "AAV2020", "CATEAAV2020"]
)


def integrate_full(t: Mapping[str, DataFrame], splits=("learn", "test")) -> DataFrame:
    """Wide per-person table of the requested splits. Their persons are
    stacked first, so that every satellite is joined once."""
    persons, parts = stacked_persons(t, splits, satellites_of(t))
    return widen(persons, t, parts)


COMPACT_COLUMNS = (
    ["split", KEY]
    + PERSON_COLUMNS[1:]
    + [LABEL, "sport_member", "JOB_SECURITY"]
    + ["Earnings", "WORKING_HOURS", "ECONOMIC_SECTOR", "Work_condition", "Employee_count"]
    + ["RETIREMENT_AGE", "RETIREMENT_INCOME", "department"]
)


def narrow_satellites(t: Mapping[str, DataFrame]) -> list[DataFrame]:
    """The satellite columns of the narrow feature table, in join order."""
    return [
        t["job_security"].select(KEY, "JOB_SECURITY"),
        t["current_jobs"].select(
            KEY, "Earnings", "WORKING_HOURS", "ECONOMIC_SECTOR", "Work_condition", "Employee_count"
        ),
        select_by_pattern(t["retired_jobs"], keep=[KEY], contains_all=("retire", "age")),
        t["pensions"].select(KEY, "RETIREMENT_INCOME"),
    ]


def with_features(persons: DataFrame, t: Mapping[str, DataFrame], parts: int | None = None) -> DataFrame:
    """Distinct person rows with the columns of the narrow feature table."""
    df = join_membership_flag(persons, t["sport_members"], flag="sport_member")
    for satellite in narrow_satellites(t):
        df = join_satellite(df, satellite, parts=parts)
    df = df.withColumn("department", department_code("Insee_code"))
    return df.select(*COMPACT_COLUMNS)


def integrate_compact(t: Mapping[str, DataFrame], splits=("learn", "test")) -> DataFrame:
    """Narrow per-person feature table of the requested splits."""
    persons, parts = stacked_persons(t, splits, narrow_satellites(t))
    return with_features(persons, t, parts)


COALESCED_COLUMNS = (
    ["split", KEY]
    + PERSON_COLUMNS[1:]
    + [LABEL]
    + JOB_FIELDS
    + ["N3", "N2", "N1", "RETIREMENT_AGE", "JOB_SECURITY", "RETIREMENT_INCOME"]
    + ["FORMER_STATUS", "CAREER_YEARS", "Sports", "Categorie", "POPULATION", "dept"]
)


def with_shared_jobs(persons: DataFrame, t: Mapping[str, DataFrame], parts: int | None = None) -> DataFrame:
    """Current and former job in shared columns, the current value winning."""
    df = join_satellite(persons, t["current_jobs"].select(KEY, *JOB_FIELDS), parts=parts)
    df = join_coalesce(df, distinct_by_key(t["retired_jobs"], KEY, parts), source=t["retired_jobs"])
    df = join_satellite(df, t["job_security"], parts=parts)
    df = join_satellite(df, t["pensions"], parts=parts)
    df = join_satellite(df, t["former_status"], parts=parts)
    df = join_satellite(
        df, sport_with_category(t["sport_members"], t["sport_codes"], parts), distinct=False, source=t["sport_members"]
    )
    df = join_lookup(df, t["job_codes"], "job_desc", "N3", columns=["N2", "N1"], keep_right_key=True)
    df = join_lookup(df, t["commune_profiles"], "Insee_code", "Insee_code", columns=["POPULATION"])
    df = df.withColumn("dept", F.substring("Insee_code", 1, 2))
    return df.select(*COALESCED_COLUMNS)


def integrate_coalesced(t: Mapping[str, DataFrame], splits=("learn", "test")) -> DataFrame:
    """Table with shared job columns of the requested splits."""
    persons, parts = stacked_persons(t, splits, satellites_of(t))
    return with_shared_jobs(persons, t, parts)
