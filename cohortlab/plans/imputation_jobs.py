"""Imputation jobs: rule fills, statistic fills and the reports around them."""

from __future__ import annotations

import logging

from pyspark.ml import Pipeline
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.operators import presets
from cohortlab.operators.model_impute import ModelImputerModel, cohort_model_imputer
from cohortlab.operators.profile import missing_by_group
from cohortlab.operators.rules import AbsentMembershipImputer, NotApplicableImputer, RareCategoryBucketer
from cohortlab.operators.stats import group_modes
from cohortlab.plans.common import wide_table
from cohortlab.plans.integration_sql import WIDE_TABLE_SQL
from cohortlab.sources.tables import input_dir, stored_once, write_snapshot

log = logging.getLogger("cohortlab.imputation")

JOB_COLUMNS_CURRENT = [
    f"{c}_current"
    for c in [
        "job_desc", "Earnings", "WORKING_HOURS", "Work_condition", "terms_of_emp",
        "OCCUPATIONAL_STATUS", "ECONOMIC_SECTOR", "EMPLOYER_TYPE", "Job_dep", "Employee_count",
        "N3", "N2", "N1",
    ]
]
JOB_COLUMNS_RETIRED = [
    f"{c}_retired"
    for c in [
        "job_desc", "Earnings", "WORKING_HOURS", "Work_condition", "terms_of_emp",
        "OCCUPATIONAL_STATUS", "ECONOMIC_SECTOR", "EMPLOYER_TYPE", "Job_dep", "Employee_count",
        "RETIREMENT_AGE", "N3", "N2", "N1",
    ]
] + ["RETIREMENT_INCOME"]


def bucket_rare_areas() -> RareCategoryBucketer:
    """The urban-area bucketer of the census preset."""
    return RareCategoryBucketer(
        inputCol="AAV2020",
        topK=presets.TOP_AREAS,
        protected=presets.PROTECTED_AREA_CODES,
        otherLabel=presets.RARE_AREA_LABEL,
        textCols=["CATEAAV2020"],
    )


def activity_earnings_after_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """After structural not-applicable fills and farmer defaults: head count,
    mean earnings and remaining missing earnings per activity type."""
    wide = wide_table(spark, base_dir, ("learn",))
    filled = presets.farmer_rules().transform(NotApplicableImputer().transform(wide))
    return filled.groupBy("activity_type").agg(
        F.count(F.lit(1)).alias("persons"),
        F.avg("Earnings_current").alias("mean_earnings"),
        F.count_if(F.col("Earnings_current").isNull()).alias("missing_earnings"),
    )


ACTIVITY_EARNINGS_AFTER_RULES_SQL = f"""
SELECT activity_type, count(*) AS persons, avg(e) AS mean_earnings,
       count(*) FILTER (WHERE e IS NULL) AS missing_earnings
FROM (
  SELECT activity_type,
         coalesce(Earnings_current,
                  CASE WHEN activity_type = 'type1_2' OR starts_with(activity_type, 'type2_') THEN 0 END,
                  CASE WHEN starts_with(Occupation_42, 'csp_1') THEN
                    CASE WHEN HIGHEST_DIPLOMA IN ('EDU1.8', 'EDU1.9') THEN 28600
                         WHEN HIGHEST_DIPLOMA IN ('EDU1.6', 'EDU1.7') THEN 24900
                         WHEN HIGHEST_DIPLOMA IN ('EDU1.3', 'EDU1.4', 'EDU1.5') THEN 22300
                         ELSE 20500 END END) AS e
  FROM ({WIDE_TABLE_SQL}) w
  WHERE split = 'learn'
)
GROUP BY activity_type
"""


def impute_not_applicable(spark: SparkSession, base_dir: str) -> DataFrame:
    """Structural gaps of both splits marked as not applicable."""
    out = NotApplicableImputer().transform(wide_table(spark, base_dir))
    return out.select("split", "primary_key", "activity_type", *JOB_COLUMNS_CURRENT, *JOB_COLUMNS_RETIRED)


def impute_absent_membership(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sport columns as text, people without a club marked not applicable."""
    out = AbsentMembershipImputer().transform(wide_table(spark, base_dir))
    return out.select("split", "primary_key", "Sports", "Categorie")


def bucket_rare_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    """Urban-area codes outside the learned frequent list folded together."""
    wide = stored_once(wide_table(spark, base_dir).select("split", "primary_key", "AAV2020", "CATEAAV2020"), "areas")
    model = bucket_rare_areas().fit(wide.filter(F.col("split") == "learn"))
    return model.transform(wide).select("split", "primary_key", "AAV2020", "CATEAAV2020")


def impute_farmer(spark: SparkSession, base_dir: str) -> DataFrame:
    """Farmers' current-job gaps filled with domain values."""
    out = presets.farmer_rules().transform(wide_table(spark, base_dir))
    return out.select("split", "primary_key", *JOB_COLUMNS_CURRENT)


def impute_retired_farmer(spark: SparkSession, base_dir: str) -> DataFrame:
    """Retired farmers' former-job gaps filled with domain values."""
    out = presets.retired_farmer_rules().transform(wide_table(spark, base_dir))
    return out.select("split", "primary_key", *JOB_COLUMNS_RETIRED)


def work_condition_from_hours(spark: SparkSession, base_dir: str) -> DataFrame:
    """Employees' missing full-time/part-time flag from yearly hours."""
    out = presets.work_condition_rule().transform(wide_table(spark, base_dir))
    return out.select("split", "primary_key", "WORKING_HOURS_current", "Work_condition_current")


def _learn(df: DataFrame) -> DataFrame:
    return df.filter(F.col("split") == "learn")


def _fit_apply(stages, wide: DataFrame):
    """Fit a chain of stages on learn rows (each on the previous stage's
    output) and apply the fitted chain to both splits. The wide table is built
    once: every stage that learns reads it again."""
    wide = stored_once(wide, "wide")
    model = Pipeline(stages=list(stages)).fit(_learn(wide))
    return model, model.transform(wide)


def _log_model_report(model) -> None:
    for stage in getattr(model, "stages", [model]):
        if isinstance(stage, ModelImputerModel):
            for target, donors, ran in stage.report():
                log.info("model fill of %s: %d donors, model %s", target, donors, "ran" if ran else "skipped")


def impute_by_regression(spark: SparkSession, base_dir: str) -> DataFrame:
    """Employees' missing yearly hours predicted by a forest trained on
    employees with observed hours (more than 100 donors needed)."""
    stage = cohort_model_imputer(
        [("WORKING_HOURS_current", "regression")], presets.COHORT_EMPLOYED, presets.COHORT_EMPLOYED,
        presets.IMPUTATION_NUMERIC_PREDICTORS, presets.IMPUTATION_CATEGORICAL_PREDICTORS, minDonors=presets.MIN_DONORS,
    )
    model, out = _fit_apply([stage], wide_table(spark, base_dir))
    _log_model_report(model)
    return out.select("split", "primary_key", "WORKING_HOURS_current")


def impute_by_classification(spark: SparkSession, base_dir: str) -> DataFrame:
    """Employees' missing economic sector predicted by a forest classifier
    trained on employees with an observed sector."""
    stage = cohort_model_imputer(
        [("ECONOMIC_SECTOR_current", "classification")], presets.COHORT_EMPLOYED, presets.COHORT_EMPLOYED,
        presets.IMPUTATION_NUMERIC_PREDICTORS, presets.IMPUTATION_CATEGORICAL_PREDICTORS, minDonors=presets.MIN_DONORS,
    )
    model, out = _fit_apply([stage], wide_table(spark, base_dir))
    _log_model_report(model)
    return out.select("split", "primary_key", "ECONOMIC_SECTOR_current")


def impute_self_employed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Self-employed people's current-job gaps: models trained on employees,
    then rules."""
    model, out = _fit_apply([presets.self_employed_models(), presets.self_employed_rules()], wide_table(spark, base_dir))
    _log_model_report(model)
    return out.select("split", "primary_key", *[c for c in JOB_COLUMNS_CURRENT])


def impute_employee(spark: SparkSession, base_dir: str) -> DataFrame:
    """Employees' current-job gaps: models, then codes derived from occupation."""
    model, out = _fit_apply([presets.employee_models(), presets.employee_rules()], wide_table(spark, base_dir))
    _log_model_report(model)
    return out.select("split", "primary_key", *JOB_COLUMNS_CURRENT)


def impute_retired_self_employed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Retired self-employed people's former-job gaps: models trained on
    retirees, pension by sex, then rules."""
    model, out = _fit_apply(
        [presets.retired_self_employed_models(), presets.retired_self_employed_rules()], wide_table(spark, base_dir)
    )
    _log_model_report(model)
    return out.select("split", "primary_key", *JOB_COLUMNS_RETIRED)


def impute_retired_employee(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every retiree's remaining former-job gaps: models, then codes from occupation."""
    model, out = _fit_apply(
        [presets.retired_employee_models(), presets.retired_employee_rules()], wide_table(spark, base_dir)
    )
    _log_model_report(model)
    return out.select("split", "primary_key", *JOB_COLUMNS_RETIRED)


def impute_all_cohorts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The nine cohort imputers in order, each fitted on the previous stage's
    learn output and applied to both splits; the fitted chain is saved and
    the imputed table is stored, then read back as the result."""
    model, out = _fit_apply(presets.cohort_stages(), wide_table(spark, base_dir))
    _log_model_report(model)
    model.write().overwrite().save(input_dir(spark, base_dir, "models", "cohort_imputation"))
    stored = write_snapshot(out, input_dir(spark, base_dir, "imputed", "all_cohorts"))
    for row in missing_by_group(stored, group_cols=("split",)).filter(F.col("missing") > 0).collect():
        log.info("after imputation, %s.%s has %d missing of %d", row["split"], row["column_name"], row["missing"], row["rows"])
    return stored


def missing_after_imputation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cells still missing per split, activity type and column after the
    full cohort imputation."""
    return missing_by_group(impute_all_cohorts(spark, base_dir))


DONOR_COLUMNS = JOB_COLUMNS_CURRENT


def donor_group_modes(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each occupation with a missing job code: donors with a job code
    and their most frequent value of each job column."""
    wide = stored_once(wide_table(spark, base_dir, ("learn",)).select("Occupation_42", *DONOR_COLUMNS), "donors")
    groups = wide.filter(F.col("job_desc_current").isNull() & F.col("Occupation_42").isNotNull()).select("Occupation_42").distinct()
    donors = wide.filter(F.col("job_desc_current").isNotNull() & F.col("Occupation_42").isNotNull())
    counts = donors.groupBy("Occupation_42").agg(F.count(F.lit(1)).alias("count_with_job_desc"))
    modes = group_modes(donors, DONOR_COLUMNS, ["Occupation_42"])
    out = groups.join(counts, "Occupation_42", "left").join(modes, "Occupation_42", "left")
    return out.select(
        "Occupation_42", F.coalesce("count_with_job_desc", F.lit(0)).cast("bigint").alias("count_with_job_desc"), *DONOR_COLUMNS
    )


DONOR_GROUP_MODES_SQL = f"""
WITH w AS (SELECT * FROM ({WIDE_TABLE_SQL}) WHERE split = 'learn'),
g AS (SELECT DISTINCT Occupation_42 FROM w WHERE job_desc_current IS NULL AND Occupation_42 IS NOT NULL),
d AS (SELECT * FROM w WHERE job_desc_current IS NOT NULL AND Occupation_42 IS NOT NULL)
SELECT g.Occupation_42,
       (SELECT count(*) FROM d WHERE d.Occupation_42 = g.Occupation_42) AS count_with_job_desc,
       {", ".join(f"(SELECT v FROM (SELECT d.{c} AS v, count(*) AS n FROM d WHERE d.Occupation_42 = g.Occupation_42 AND d.{c} IS NOT NULL GROUP BY 1) ORDER BY n DESC, v LIMIT 1) AS {c}" for c in JOB_COLUMNS_CURRENT)}
FROM g
"""


_CURRENT_TEXT = ["job_desc", "Work_condition", "terms_of_emp", "OCCUPATIONAL_STATUS", "ECONOMIC_SECTOR",
                 "EMPLOYER_TYPE", "Job_dep", "Employee_count", "N3", "N2", "N1"]
_NON_EMPLOYED = "(activity_type = 'type1_2' OR starts_with(activity_type, 'type2_'))"
_NON_RETIRED = "(activity_type IS DISTINCT FROM 'type2_1')"


def _na_fill(col: str, text: bool, cond: str) -> str:
    value = "'not_applicable'" if text else "0"
    return f"coalesce({col}, CASE WHEN {cond} THEN {value} END) AS {col}"


IMPUTE_NOT_APPLICABLE_SQL = f"""
SELECT split, primary_key, activity_type,
       {", ".join(_na_fill(c, c.split("_current")[0] in _CURRENT_TEXT, _NON_EMPLOYED) for c in JOB_COLUMNS_CURRENT)},
       {", ".join(_na_fill(c, c.split("_retired")[0] in _CURRENT_TEXT, _NON_RETIRED) for c in JOB_COLUMNS_RETIRED)}
FROM ({WIDE_TABLE_SQL}) w
"""

IMPUTE_ABSENT_MEMBERSHIP_SQL = f"""
SELECT split, primary_key, coalesce(Sports, 'not_applicable') AS Sports,
       coalesce(CAST(Categorie AS VARCHAR), 'not_applicable') AS Categorie
FROM ({WIDE_TABLE_SQL}) w
"""

BUCKET_RARE_CATEGORIES_SQL = f"""
WITH w AS ({WIDE_TABLE_SQL}),
top AS (SELECT AAV2020 FROM w WHERE split = 'learn' AND AAV2020 IS NOT NULL
        GROUP BY AAV2020 ORDER BY count(*) DESC, AAV2020 LIMIT 100)
SELECT split, primary_key,
       CASE WHEN AAV2020 IS NULL OR AAV2020 IN (SELECT AAV2020 FROM top)
                 OR AAV2020 IN ('000', 'BAL', 'CHA', 'GEN', 'LAU', 'LUX', 'MON', 'SAR')
            THEN AAV2020 ELSE '101' END AS AAV2020,
       CAST(CATEAAV2020 AS VARCHAR) AS CATEAAV2020
FROM w
"""


def _fixed_fill_sql(sfx: str, cohort: str, extra: dict[str, str]) -> str:
    rules = {
        f"job_desc{sfx}": "'100x'", f"Earnings{sfx}": None, f"WORKING_HOURS{sfx}": "2667",
        f"Work_condition{sfx}": "'C'", f"terms_of_emp{sfx}": "'AUT'", f"OCCUPATIONAL_STATUS{sfx}": "'O'",
        f"ECONOMIC_SECTOR{sfx}": "'AZ'", f"EMPLOYER_TYPE{sfx}": "'ct_0'", f"Job_dep{sfx}": "substr(Insee_code, 1, 2)",
        f"Employee_count{sfx}": "'unknown'", f"N3{sfx}": "'100x'", f"N2{sfx}": "Occupation_42", f"N1{sfx}": "'csp_1'",
    }
    rules.update(extra)
    cols = JOB_COLUMNS_CURRENT if sfx == "_current" else JOB_COLUMNS_RETIRED
    out = []
    for c in cols:
        v = rules.get(c)
        out.append(c if v is None else f"coalesce({c}, CASE WHEN {cohort} THEN {v} END) AS {c}")
    return ", ".join(out)


IMPUTE_FARMER_SQL = f"""
SELECT split, primary_key, {_fixed_fill_sql("_current", "starts_with(Occupation_42, 'csp_1')", {
    "Earnings_current": "CASE WHEN HIGHEST_DIPLOMA IN ('EDU1.8', 'EDU1.9') THEN 28600 "
                        "WHEN HIGHEST_DIPLOMA IN ('EDU1.6', 'EDU1.7') THEN 24900 "
                        "WHEN HIGHEST_DIPLOMA IN ('EDU1.3', 'EDU1.4', 'EDU1.5') THEN 22300 ELSE 20500 END"})}
FROM ({WIDE_TABLE_SQL}) w
"""

IMPUTE_RETIRED_FARMER_SQL = f"""
SELECT split, primary_key, {_fixed_fill_sql("_retired", "(activity_type = 'type2_1' AND starts_with(Occupation_42, 'csp_7_1'))", {
    "RETIREMENT_INCOME": "CASE sex WHEN 'Female' THEN 870 WHEN 'Male' THEN 1080 END"})}
FROM ({WIDE_TABLE_SQL}) w
"""

WORK_CONDITION_FROM_HOURS_SQL = f"""
SELECT split, primary_key, WORKING_HOURS_current,
       coalesce(Work_condition_current,
                CASE WHEN activity_type = 'type1_1' THEN
                  CASE WHEN WORKING_HOURS_current > 1607 THEN 'C' WHEN WORKING_HOURS_current <= 1607 THEN 'P' END
                END) AS Work_condition_current
FROM ({WIDE_TABLE_SQL}) w
"""
