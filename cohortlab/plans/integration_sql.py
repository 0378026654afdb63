"""Reference SQL (DuckDB dialect) for the per-person tables, over views named
after the input tables. Tests compare the Spark jobs with these statements.

``isnan`` cleanup turns floating NaN into NULL, as the Spark readers do.
"""

_NN = "CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}"

_JOB_TEXT = (
    "job_desc, {e}, {w}, Work_condition, terms_of_emp, OCCUPATIONAL_STATUS, "
    "ECONOMIC_SECTOR, EMPLOYER_TYPE, Job_dep, Employee_count"
).format(e=_NN.format(c="Earnings"), w=_NN.format(c="WORKING_HOURS"))

# CTEs shared by the per-person tables: distinct, NaN-cleaned inputs.
CLEAN_INPUTS_SQL = f"""
people AS (
  SELECT 'learn' AS split, primary_key, Insee_code, AGE_2018, sex, activity_type,
         Occupation_42, HIGHEST_DIPLOMA, Household, target
  FROM (SELECT DISTINCT primary_key, Insee_code, AGE_2018, sex, activity_type, Occupation_42,
               HIGHEST_DIPLOMA, Household, {_NN.format(c="target")} FROM learn_people)
  UNION ALL
  SELECT 'test' AS split, primary_key, Insee_code, AGE_2018, sex, activity_type,
         Occupation_42, HIGHEST_DIPLOMA, Household, CAST(NULL AS DOUBLE) AS target
  FROM (SELECT DISTINCT * FROM test_people)
),
cj AS (SELECT DISTINCT primary_key, {_JOB_TEXT} FROM current_jobs),
rj AS (SELECT DISTINCT primary_key, {_JOB_TEXT}, {_NN.format(c="RETIREMENT_AGE")} FROM retired_jobs),
js AS (SELECT DISTINCT primary_key, JOB_SECURITY FROM job_security),
pe AS (SELECT DISTINCT primary_key, {_NN.format(c="RETIREMENT_INCOME")} FROM pensions),
fs AS (SELECT DISTINCT primary_key, FORMER_STATUS, CAREER_YEARS FROM former_status),
sp AS (SELECT s.primary_key, s.Sports, sc.Categorie
       FROM (SELECT DISTINCT primary_key, Sports FROM sport_members) s
       LEFT JOIN sport_codes sc ON s.Sports = sc.Code),
cl AS (SELECT Insee_code, {_NN.format(c="X")}, {_NN.format(c="Y")} FROM commune_locations)
"""

_CUR = ", ".join(
    f"cj.{c} AS {c}_current"
    for c in [
        "job_desc", "Earnings", "WORKING_HOURS", "Work_condition", "terms_of_emp",
        "OCCUPATIONAL_STATUS", "ECONOMIC_SECTOR", "EMPLOYER_TYPE", "Job_dep", "Employee_count",
    ]
)
_RET = ", ".join(
    f"rj.{c} AS {c}_retired"
    for c in [
        "job_desc", "Earnings", "WORKING_HOURS", "Work_condition", "terms_of_emp",
        "OCCUPATIONAL_STATUS", "ECONOMIC_SECTOR", "EMPLOYER_TYPE", "Job_dep", "Employee_count",
        "RETIREMENT_AGE",
    ]
)

# The wide per-person table of both splits.
WIDE_TABLE_SQL = f"""
WITH {CLEAN_INPUTS_SQL},
cjc AS (SELECT {_CUR}, jc.N3 AS N3_current, jc.N2 AS N2_current, jc.N1 AS N1_current,
               cj.primary_key AS k
        FROM cj LEFT JOIN job_codes jc ON cj.job_desc = jc.N3),
rjc AS (SELECT {_RET}, jc.N3 AS N3_retired, jc.N2 AS N2_retired, jc.N1 AS N1_retired,
               rj.primary_key AS k
        FROM rj LEFT JOIN job_codes jc ON rj.job_desc = jc.N3)
SELECT p.split, p.primary_key, p.Insee_code, p.AGE_2018, p.sex, p.activity_type, p.Occupation_42,
       p.HIGHEST_DIPLOMA, p.Household, p.target,
       cjc.* EXCLUDE (k), js.JOB_SECURITY, rjc.* EXCLUDE (k), pe.RETIREMENT_INCOME,
       fs.FORMER_STATUS, fs.CAREER_YEARS, sp.Sports, sp.Categorie, cl.X, cl.Y,
       cp.POPULATION, cp.ADM_TYPE, cp.DENSITY_CLASS, ua.CODGEO, ua.AAV2020, ua.CATEAAV2020
FROM people p
LEFT JOIN cjc ON p.primary_key = cjc.k
LEFT JOIN js ON p.primary_key = js.primary_key
LEFT JOIN rjc ON p.primary_key = rjc.k
LEFT JOIN pe ON p.primary_key = pe.primary_key
LEFT JOIN fs ON p.primary_key = fs.primary_key
LEFT JOIN sp ON p.primary_key = sp.primary_key
LEFT JOIN cl ON p.Insee_code = cl.Insee_code
LEFT JOIN commune_profiles cp ON p.Insee_code = cp.Insee_code
LEFT JOIN urban_areas ua ON p.Insee_code = ua.CODGEO
"""

# The narrow per-person feature table of both splits.
COMPACT_TABLE_SQL = f"""
WITH {CLEAN_INPUTS_SQL},
sm AS (SELECT DISTINCT primary_key FROM sport_members),
cjn AS (SELECT DISTINCT primary_key, Earnings, WORKING_HOURS, ECONOMIC_SECTOR, Work_condition,
               Employee_count FROM cj),
rjn AS (SELECT DISTINCT primary_key, RETIREMENT_AGE FROM rj),
pen AS (SELECT DISTINCT primary_key, RETIREMENT_INCOME FROM pe)
SELECT p.split, p.primary_key, p.Insee_code, p.AGE_2018, p.sex, p.activity_type, p.Occupation_42,
       p.HIGHEST_DIPLOMA, p.Household, p.target,
       CAST(CASE WHEN sm.primary_key IS NULL THEN 0 ELSE 1 END AS INTEGER) AS sport_member,
       js.JOB_SECURITY, cjn.Earnings, cjn.WORKING_HOURS, cjn.ECONOMIC_SECTOR, cjn.Work_condition,
       cjn.Employee_count, rjn.RETIREMENT_AGE, pen.RETIREMENT_INCOME,
       CASE WHEN p.Insee_code IS NULL THEN NULL ELSE substr(lpad(p.Insee_code, 5, '0'), 1, 2) END
         AS department
FROM people p
LEFT JOIN sm ON p.primary_key = sm.primary_key
LEFT JOIN js ON p.primary_key = js.primary_key
LEFT JOIN cjn ON p.primary_key = cjn.primary_key
LEFT JOIN rjn ON p.primary_key = rjn.primary_key
LEFT JOIN pen ON p.primary_key = pen.primary_key
"""

# Current and former job in shared columns, the current value winning.
COALESCED_TABLE_SQL = f"""
WITH {CLEAN_INPUTS_SQL},
j AS (
  SELECT p.*,
    coalesce(cj.job_desc, rj.job_desc) AS job_desc,
    coalesce(cj.Earnings, rj.Earnings) AS Earnings,
    coalesce(cj.WORKING_HOURS, rj.WORKING_HOURS) AS WORKING_HOURS,
    coalesce(cj.Work_condition, rj.Work_condition) AS Work_condition,
    coalesce(cj.terms_of_emp, rj.terms_of_emp) AS terms_of_emp,
    coalesce(cj.OCCUPATIONAL_STATUS, rj.OCCUPATIONAL_STATUS) AS OCCUPATIONAL_STATUS,
    coalesce(cj.ECONOMIC_SECTOR, rj.ECONOMIC_SECTOR) AS ECONOMIC_SECTOR,
    coalesce(cj.EMPLOYER_TYPE, rj.EMPLOYER_TYPE) AS EMPLOYER_TYPE,
    coalesce(cj.Job_dep, rj.Job_dep) AS Job_dep,
    coalesce(cj.Employee_count, rj.Employee_count) AS Employee_count,
    rj.RETIREMENT_AGE
  FROM people p
  LEFT JOIN cj ON p.primary_key = cj.primary_key
  LEFT JOIN rj ON p.primary_key = rj.primary_key
)
SELECT j.split, j.primary_key, j.Insee_code, j.AGE_2018, j.sex, j.activity_type, j.Occupation_42,
       j.HIGHEST_DIPLOMA, j.Household, j.target, j.job_desc, j.Earnings, j.WORKING_HOURS,
       j.Work_condition, j.terms_of_emp, j.OCCUPATIONAL_STATUS, j.ECONOMIC_SECTOR, j.EMPLOYER_TYPE,
       j.Job_dep, j.Employee_count, jc.N3, jc.N2, jc.N1, j.RETIREMENT_AGE, js.JOB_SECURITY,
       pe.RETIREMENT_INCOME, fs.FORMER_STATUS, fs.CAREER_YEARS, sp.Sports, sp.Categorie,
       cp.POPULATION, substr(j.Insee_code, 1, 2) AS dept
FROM j
LEFT JOIN js ON j.primary_key = js.primary_key
LEFT JOIN pe ON j.primary_key = pe.primary_key
LEFT JOIN fs ON j.primary_key = fs.primary_key
LEFT JOIN sp ON j.primary_key = sp.primary_key
LEFT JOIN job_codes jc ON j.job_desc = jc.N3
LEFT JOIN commune_profiles cp ON j.Insee_code = cp.Insee_code
"""
