"""Edge cases of the rule stages, joins and scalar functions, on small rows
built here (including NULLs and unusual codes)."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cohortlab.functions.codes import code_from_digits, department_code
from cohortlab.operators import presets
from cohortlab.operators.joins import join_coalesce, join_membership_flag
from cohortlab.operators.rules import AbsentMembershipImputer, NotApplicableImputer, RareCategoryBucketer

JOB = "job_desc_current string, Earnings_current double, WORKING_HOURS_current double, Work_condition_current string"
RET = "job_desc_retired string, WORKING_HOURS_retired double, RETIREMENT_INCOME double"


def test_not_applicable_fills_student_and_keeps_null_activity(spark):
    df = spark.createDataFrame(
        [(1, "type2_2", None, None, None, None, None, None, None), (2, None, None, None, None, None, None, None, None)],
        f"primary_key long, activity_type string, {JOB}, {RET}",
    )
    out = {r.primary_key: r for r in NotApplicableImputer().transform(df).collect()}
    s = out[1]
    assert s.job_desc_current == "not_applicable" and s.Earnings_current == 0 and s.WORKING_HOURS_current == 0
    assert s.job_desc_retired == "not_applicable" and s.RETIREMENT_INCOME == 0
    n = out[2]
    assert n.job_desc_retired == "not_applicable" and n.RETIREMENT_INCOME == 0
    assert n.job_desc_current is None and n.Earnings_current is None


def test_not_applicable_is_idempotent_and_keeps_values(spark):
    df = spark.createDataFrame(
        [(1, "type1_2", "x", 5.0, None, None, None, None, None)], f"primary_key long, activity_type string, {JOB}, {RET}"
    )
    once = NotApplicableImputer().transform(df)
    twice = NotApplicableImputer().transform(once)
    assert once.collect() == twice.collect()
    r = once.first()
    assert r.job_desc_current == "x" and r.Earnings_current == 5.0 and r.Work_condition_current == "not_applicable"


def _farmer_rows(spark):
    schema = (
        "primary_key long, Insee_code string, activity_type string, Occupation_42 string, HIGHEST_DIPLOMA string, "
        "job_desc_current string, Earnings_current double, WORKING_HOURS_current double, Work_condition_current string, "
        "N3_current string, N2_current string, N1_current string, Job_dep_current string"
    )
    rows = [
        (1, "2A004", "type1_1", "csp_1_1", "EDU1.8", None, None, None, None, None, None, None, None),
        (2, "75056", "type1_1", "csp_1_1", "EDU1.6", None, None, None, None, None, None, None, None),
        (3, None, "type1_1", "csp_1_1", "EDU1.4", None, None, None, None, None, None, None, None),
        (4, "01004", "type1_1", "csp_1_1", None, None, None, 900.0, None, None, None, None, None),
        (5, "01004", "type1_1", "csp_3_4", "EDU1.8", None, None, None, None, None, None, None, None),
    ]
    return spark.createDataFrame(rows, schema)


def test_farmer_rules(spark):
    out = {r.primary_key: r for r in presets.farmer_rules().transform(_farmer_rows(spark)).collect()}
    assert [out[k].Earnings_current for k in (1, 2, 3, 4)] == [28600, 24900, 22300, 20500]
    assert out[4].WORKING_HOURS_current == 900 and out[4].Work_condition_current == "C"
    assert out[1].WORKING_HOURS_current == 2667 and out[1].job_desc_current == "100x" and out[1].N3_current == "100x"
    assert out[1].N2_current == "csp_1_1" and out[1].N1_current == "csp_1" and out[1].Job_dep_current == "2A"
    assert out[3].Job_dep_current is None
    assert out[5].Earnings_current is None and out[5].job_desc_current is None


def test_employee_rules_derive_codes(spark):
    out = {r.primary_key: r for r in presets.employee_rules().transform(_farmer_rows(spark)).collect()}
    r = out[5]
    assert (r.job_desc_current, r.N3_current, r.N2_current, r.N1_current, r.Job_dep_current) == (
        "340x", "340x", "csp_3_4", "csp_3", "01"
    )


def test_work_condition_threshold(spark):
    df = spark.createDataFrame(
        [(1, "type1_1", 1607.0, None), (2, "type1_1", 1608.0, None), (3, "type1_1", None, None), (4, "type1_2", 1.0, None)],
        "primary_key long, activity_type string, WORKING_HOURS_current double, Work_condition_current string",
    )
    out = {r.primary_key: r.Work_condition_current for r in presets.work_condition_rule().transform(df).collect()}
    assert out == {1: "P", 2: "C", 3: None, 4: None}


def test_retired_pensions_by_sex(spark):
    df = spark.createDataFrame(
        [(1, "type2_1", "csp_7_1", "Female", None), (2, "type2_1", "csp_7_1", "Male", None), (3, "type2_1", "csp_7_1", None, None),
         (4, "type2_1", "csp_7_2", "Female", None), (5, "type2_1", "csp_7_2", "Male", None)],
        "primary_key long, activity_type string, Occupation_42 string, sex string, RETIREMENT_INCOME double",
    )
    farmer = {r.primary_key: r.RETIREMENT_INCOME for r in presets.retired_farmer_rules().transform(df).collect()}
    assert (farmer[1], farmer[2], farmer[3]) == (870, 1080, None)
    self_emp = {r.primary_key: r.RETIREMENT_INCOME for r in presets.retired_self_employed_rules().transform(df).collect()}
    assert (self_emp[4], self_emp[5]) == (870, 1440)


def test_absent_membership(spark):
    df = spark.createDataFrame([(1, "F1", 3), (2, None, None)], "primary_key long, Sports string, Categorie long")
    out = {r.primary_key: r for r in AbsentMembershipImputer().transform(df).collect()}
    assert (out[1].Sports, out[1].Categorie) == ("F1", "3")
    assert (out[2].Sports, out[2].Categorie) == ("not_applicable", "not_applicable")


def test_rare_buckets_keep_protected_and_nulls(spark):
    learn = spark.createDataFrame([(i, f"{i % 3:03d}", 11) for i in range(30)], "primary_key long, AAV2020 string, CATEAAV2020 long")
    model = RareCategoryBucketer(topK=2, protected=presets.PROTECTED_AREA_CODES, textCols=["CATEAAV2020"]).fit(learn)
    test = spark.createDataFrame([(1, "LUX", 20), (2, "999", None), (3, None, 11), (4, "000", 11)], "primary_key long, AAV2020 string, CATEAAV2020 long")
    out = {r.primary_key: r for r in model.transform(test).collect()}
    assert (out[1].AAV2020, out[2].AAV2020, out[3].AAV2020, out[4].AAV2020) == ("LUX", "101", None, "000")
    assert (out[1].CATEAAV2020, out[2].CATEAAV2020) == ("20", None)


def test_join_coalesce_and_membership(spark):
    left = spark.createDataFrame([(1, 1), (2, None), (3, None)], "primary_key long, v long")
    right = spark.createDataFrame([(1, 2), (2, 2)], "primary_key long, v long")
    out = {r.primary_key: r.v for r in join_coalesce(left, right).collect()}
    assert out == {1: 1, 2: 2, 3: None}
    sport = spark.createDataFrame([(1, "a"), (1, "b")], "primary_key long, Sports string")
    flagged = join_membership_flag(left, sport, flag="sport_member").collect()
    assert len(flagged) == 3 and {r.primary_key: r.sport_member for r in flagged} == {1: 1, 2: 0, 3: 0}


def test_department_and_digit_codes(spark):
    df = spark.createDataFrame([("1004",), ("75056",), (None,), ("2A004",)], "c string")
    got = [r[0] for r in df.select(department_code("c")).collect()]
    assert got == ["01", "75", None, "2A"]
    occ = spark.createDataFrame([("csp_3_4",), ("abc",), (None,)], "o string")
    assert [r[0] for r in occ.select(code_from_digits("o")).collect()] == ["340x", None, None]


@pytest.mark.parametrize("stage", [presets.farmer_rules, presets.retired_farmer_rules, presets.employee_rules])
def test_rule_stages_round_trip(spark, tmp_path, stage):
    from cohortlab.operators.rules import CohortRuleImputer

    s = stage()
    path = str(tmp_path / "stage")
    s.save(path)
    loaded = CohortRuleImputer.load(path)
    df = _farmer_rows(spark)
    assert loaded.transform(df).collect() == s.transform(df).collect()


def test_membership_codes_as_decimal_text(spark):
    df = spark.createDataFrame([(1, "F1", 3.0), (2, None, 2.5), (3, "F2", None)], "primary_key long, Sports string, Categorie double")
    out = {r.primary_key: r.Categorie for r in AbsentMembershipImputer().transform(df).collect()}
    assert out == {1: "3", 2: "2.5", 3: "not_applicable"}
