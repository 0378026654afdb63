"""Census presets: the cohorts, domain constants and rule tables of the
person survey. Everything census-specific lives here; the stages themselves
are generic.

Activity codes: type1_1 employed, type1_2 unemployed, type2_1 retired,
type2_2 student, type2_3 under 14, type2_4 homemaker, type2_5 other inactive.
Occupation codes ``csp_<group>_<n>``: csp_1 farmers, csp_2 self-employed,
csp_7_1 retired farmers, csp_7_2 retired self-employed, csp_7 retirees.
"""

from __future__ import annotations

from cohortlab.operators.model_impute import cohort_model_imputer
from cohortlab.operators.rules import AbsentMembershipImputer, CohortRuleImputer, NotApplicableImputer, RareCategoryBucketer

CURRENT = "_current"
RETIRED = "_retired"

# Urban-area codes always kept by the rare-category bucketer: outside any
# area, and the cross-border areas.
PROTECTED_AREA_CODES = ["000", "BAL", "CHA", "GEN", "LAU", "LUX", "MON", "SAR"]
RARE_AREA_LABEL = "101"
TOP_AREAS = 100

# Yearly hours above which a job counts as full time (C), else part time (P).
FULL_TIME_HOURS = 1607
# Yearly hours assumed for farmers.
FARMER_HOURS = 2667

# Farmers' yearly earnings by highest diploma; any other diploma, NULL too,
# gets the default.
FARMER_EARNINGS_SQL = (
    "CASE WHEN HIGHEST_DIPLOMA IN ('EDU1.8', 'EDU1.9') THEN 28600 "
    "WHEN HIGHEST_DIPLOMA IN ('EDU1.6', 'EDU1.7') THEN 24900 "
    "WHEN HIGHEST_DIPLOMA IN ('EDU1.3', 'EDU1.4', 'EDU1.5') THEN 22300 "
    "ELSE 20500 END"
)
# Monthly pension of retired farmers by sex; other values stay NULL.
RETIRED_FARMER_PENSION_SQL = "CASE sex WHEN 'Female' THEN 870 WHEN 'Male' THEN 1080 END"
# Monthly pension of retired self-employed people by sex; other values stay NULL.
RETIRED_SELF_EMPLOYED_PENSION_SQL = "CASE sex WHEN 'Female' THEN 870 WHEN 'Male' THEN 1440 END"

COHORT_FARMER = "startswith(Occupation_42, 'csp_1')"
COHORT_SELF_EMPLOYED = "startswith(Occupation_42, 'csp_2')"
COHORT_EMPLOYED = "activity_type = 'type1_1'"
COHORT_RETIRED = "activity_type = 'type2_1'"
COHORT_RETIRED_FARMER = "activity_type = 'type2_1' AND startswith(Occupation_42, 'csp_7_1')"
COHORT_RETIRED_SELF_EMPLOYED = "activity_type = 'type2_1' AND startswith(Occupation_42, 'csp_7_2')"
COHORT_RETIREE_DONORS = "startswith(Occupation_42, 'csp_7')"

JOB_DEPARTMENT_SQL = "substring(Insee_code, 1, 2)"
DIGIT_CODE_SQL = "concat(nullif(regexp_replace(Occupation_42, '[^0-9]', ''), ''), '0x')"


def _hours_rule(sfx: str) -> tuple[str, str]:
    hours = f"WORKING_HOURS{sfx}"
    return (
        f"Work_condition{sfx}",
        f"CASE WHEN {hours} > {FULL_TIME_HOURS} THEN 'C' WHEN {hours} <= {FULL_TIME_HOURS} THEN 'P' END",
    )


def _fixed_job_rules(sfx: str, code: str, group: str) -> list[tuple[str, str]]:
    """Rules shared by farmers and retired farmers (``code`` 100x, ``group`` csp_1)."""
    return [
        (f"job_desc{sfx}", f"'{code}'"),
        (f"N3{sfx}", f"'{code}'"),
        (f"Work_condition{sfx}", "'C'"),
        (f"terms_of_emp{sfx}", "'AUT'"),
        (f"OCCUPATIONAL_STATUS{sfx}", "'O'"),
        (f"ECONOMIC_SECTOR{sfx}", "'AZ'"),
        (f"EMPLOYER_TYPE{sfx}", "'ct_0'"),
        (f"WORKING_HOURS{sfx}", str(FARMER_HOURS)),
        (f"Employee_count{sfx}", "'unknown'"),
        (f"N2{sfx}", "Occupation_42"),
        (f"N1{sfx}", f"'{group}'"),
        (f"Job_dep{sfx}", JOB_DEPARTMENT_SQL),
    ]


def farmer_rules() -> CohortRuleImputer:
    """Working farmers: fixed job values, earnings by diploma."""
    rules = _fixed_job_rules(CURRENT, "100x", "csp_1") + [(f"Earnings{CURRENT}", FARMER_EARNINGS_SQL)]
    return CohortRuleImputer(cohort=COHORT_FARMER, levels=CohortRuleImputer.encode_levels([rules]))


def retired_farmer_rules() -> CohortRuleImputer:
    """Retired farmers: fixed former-job values, pension by sex."""
    rules = _fixed_job_rules(RETIRED, "100x", "csp_1") + [("RETIREMENT_INCOME", RETIRED_FARMER_PENSION_SQL)]
    return CohortRuleImputer(cohort=COHORT_RETIRED_FARMER, levels=CohortRuleImputer.encode_levels([rules]))


def _self_employed_levels(sfx: str, extra: list[tuple[str, str]] = ()) -> list[list[tuple[str, str]]]:
    first = [
        (f"job_desc{sfx}", "'200x'"),
        (f"N3{sfx}", "'200x'"),
        (f"N2{sfx}", "Occupation_42"),
        (f"N1{sfx}", "'csp_2'"),
        (f"OCCUPATIONAL_STATUS{sfx}", "'O'"),
        (f"terms_of_emp{sfx}", "'AUT'"),
        (f"EMPLOYER_TYPE{sfx}", "'ct_0'"),
        (f"Employee_count{sfx}", "'unknown'"),
        (f"Job_dep{sfx}", JOB_DEPARTMENT_SQL),
        _hours_rule(sfx),
    ] + list(extra)
    return [first]


def _employee_levels(sfx: str) -> list[list[tuple[str, str]]]:
    first = [
        (f"job_desc{sfx}", DIGIT_CODE_SQL),
        (f"N2{sfx}", "Occupation_42"),
        (f"N1{sfx}", "substring(Occupation_42, 1, 5)"),
        (f"OCCUPATIONAL_STATUS{sfx}", "'O'"),
        (f"Employee_count{sfx}", "'unknown'"),
        (f"Job_dep{sfx}", JOB_DEPARTMENT_SQL),
        _hours_rule(sfx),
    ]
    second = [(f"N3{sfx}", f"job_desc{sfx}")]
    return [first, second]


def self_employed_rules() -> CohortRuleImputer:
    return CohortRuleImputer(
        cohort=COHORT_SELF_EMPLOYED, levels=CohortRuleImputer.encode_levels(_self_employed_levels(CURRENT))
    )


def employee_rules() -> CohortRuleImputer:
    return CohortRuleImputer(
        cohort=COHORT_EMPLOYED, levels=CohortRuleImputer.encode_levels(_employee_levels(CURRENT))
    )


def retired_self_employed_rules() -> CohortRuleImputer:
    levels = _self_employed_levels(RETIRED, [("RETIREMENT_INCOME", RETIRED_SELF_EMPLOYED_PENSION_SQL)])
    return CohortRuleImputer(
        cohort=COHORT_RETIRED_SELF_EMPLOYED, levels=CohortRuleImputer.encode_levels(levels)
    )


def retired_employee_rules() -> CohortRuleImputer:
    return CohortRuleImputer(
        cohort=COHORT_RETIRED, levels=CohortRuleImputer.encode_levels(_employee_levels(RETIRED))
    )


def work_condition_rule(sfx: str = CURRENT, cohort: str = COHORT_EMPLOYED) -> CohortRuleImputer:
    """The full-time/part-time flag from yearly hours, alone."""
    return CohortRuleImputer(cohort=cohort, levels=CohortRuleImputer.encode_levels([[_hours_rule(sfx)]]))


# Predictors of the model fills: age, diploma, household, occupation, job
# security, department and commune.
IMPUTATION_NUMERIC_PREDICTORS = ["AGE_2018"]
IMPUTATION_CATEGORICAL_PREDICTORS = [
    "HIGHEST_DIPLOMA",
    "Household",
    "Occupation_42",
    "JOB_SECURITY",
    "department",
    "Insee_code",
]
MIN_DONORS = 100


def _model_imputer(targets, donors: str, recipients: str, **params):
    return cohort_model_imputer(
        targets,
        donors,
        recipients,
        IMPUTATION_NUMERIC_PREDICTORS,
        IMPUTATION_CATEGORICAL_PREDICTORS,
        minDonors=MIN_DONORS,
        **params,
    )


def self_employed_models(**params):
    """Hours, earnings and sector of the self-employed, learned from employees."""
    return _model_imputer(
        [(f"WORKING_HOURS{CURRENT}", "regression"), (f"Earnings{CURRENT}", "regression"),
         (f"ECONOMIC_SECTOR{CURRENT}", "classification")],
        COHORT_EMPLOYED, COHORT_SELF_EMPLOYED, **params,
    )


def employee_models(**params):
    """Hours, earnings, sector, terms and employer type of employees."""
    return _model_imputer(
        [(f"WORKING_HOURS{CURRENT}", "regression"), (f"Earnings{CURRENT}", "regression"),
         (f"ECONOMIC_SECTOR{CURRENT}", "classification"), (f"terms_of_emp{CURRENT}", "classification"),
         (f"EMPLOYER_TYPE{CURRENT}", "classification")],
        COHORT_EMPLOYED, COHORT_EMPLOYED, **params,
    )


def retired_self_employed_models(**params):
    """Former hours and sector of retired self-employed people, learned from retirees."""
    return _model_imputer(
        [(f"WORKING_HOURS{RETIRED}", "regression"), (f"ECONOMIC_SECTOR{RETIRED}", "classification")],
        COHORT_RETIREE_DONORS, COHORT_RETIRED_SELF_EMPLOYED, **params,
    )


def retired_employee_models(**params):
    """Former hours, pension, sector, terms and employer type of retirees."""
    return _model_imputer(
        [(f"WORKING_HOURS{RETIRED}", "regression"), ("RETIREMENT_INCOME", "regression"),
         (f"ECONOMIC_SECTOR{RETIRED}", "classification"), (f"terms_of_emp{RETIRED}", "classification"),
         (f"EMPLOYER_TYPE{RETIRED}", "classification")],
        COHORT_RETIREE_DONORS, COHORT_RETIRED, **params,
    )


def cohort_stages(**model_params) -> list:
    """The nine cohort imputers in their fixed order (first fill wins): not
    applicable, sport membership, rare urban areas, self-employed, farmer,
    employee, retired farmer, retired self-employed, retired employee. Model
    imputers precede the rules of their cohort, whose full-time flag reads
    the filled hours."""
    return [
        NotApplicableImputer(),
        AbsentMembershipImputer(),
        RareCategoryBucketer(
            inputCol="AAV2020", topK=TOP_AREAS, protected=PROTECTED_AREA_CODES,
            otherLabel=RARE_AREA_LABEL, textCols=["CATEAAV2020"],
        ),
        self_employed_models(**model_params),
        self_employed_rules(),
        farmer_rules(),
        employee_models(**model_params),
        employee_rules(),
        retired_farmer_rules(),
        retired_self_employed_models(**model_params),
        retired_self_employed_rules(),
        retired_employee_models(**model_params),
        retired_employee_rules(),
    ]
