"""Explicit schemas of the input tables.

Every table is read with a declared schema: code columns are text (leading
zeros matter, so a type is never inferred for them), measures are doubles and
counts are longs.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
L = T.LongType()
D = T.DoubleType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


PEOPLE_COLUMNS = [
    ("primary_key", L),
    ("Insee_code", S),
    ("AGE_2018", L),
    ("sex", S),
    ("activity_type", S),
    ("Occupation_42", S),
    ("HIGHEST_DIPLOMA", S),
    ("Household", S),
]

JOB_COLUMNS = [
    ("primary_key", L),
    ("job_desc", S),
    ("Earnings", D),
    ("WORKING_HOURS", D),
    ("Work_condition", S),
    ("terms_of_emp", S),
    ("OCCUPATIONAL_STATUS", S),
    ("ECONOMIC_SECTOR", S),
    ("EMPLOYER_TYPE", S),
    ("Job_dep", S),
    ("Employee_count", S),
]

SCHEMAS: dict[str, T.StructType] = {
    "learn_people": _schema(*PEOPLE_COLUMNS, ("target", D)),
    "test_people": _schema(*PEOPLE_COLUMNS),
    "current_jobs": _schema(*JOB_COLUMNS),
    "retired_jobs": _schema(*JOB_COLUMNS, ("RETIREMENT_AGE", D)),
    "pensions": _schema(("primary_key", L), ("RETIREMENT_INCOME", D)),
    "job_security": _schema(("primary_key", L), ("JOB_SECURITY", S)),
    "sport_members": _schema(("primary_key", L), ("Sports", S)),
    "former_status": _schema(("primary_key", L), ("FORMER_STATUS", S), ("CAREER_YEARS", L)),
    "job_codes": _schema(("N3", S), ("N2", S), ("N1", S)),
    "sport_codes": _schema(
        ("Code", S), ("Categorie", L), ("Nom_federation", S), ("Nom_categorie", S)
    ),
    "commune_locations": _schema(
        ("Insee_code", S), ("X", D), ("Y", D), ("LAT", D), ("Long", D)
    ),
    "commune_profiles": _schema(
        ("Insee_code", S), ("POPULATION", L), ("ADM_TYPE", S), ("DENSITY_CLASS", L)
    ),
    "urban_areas": _schema(
        ("CODGEO", S),
        ("LIBGEO", S),
        ("AAV2020", S),
        ("LIBAAV2020", S),
        ("CATEAAV2020", L),
        ("DEP", S),
        ("REG", S),
    ),
}

PERSON_TABLES = ("learn_people", "test_people")
SATELLITE_TABLES = (
    "current_jobs",
    "job_security",
    "retired_jobs",
    "pensions",
    "former_status",
    "sport_members",
)
LOOKUP_TABLES = (
    "job_codes",
    "sport_codes",
    "commune_locations",
    "commune_profiles",
    "urban_areas",
)
ALL_TABLES = PERSON_TABLES + SATELLITE_TABLES + LOOKUP_TABLES

SPLITS = ("learn", "test")
KEY = "primary_key"
LABEL = "target"
