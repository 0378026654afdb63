"""Profiling jobs: what the tables hold, how learn and test compare, where
people live, and how the label and key measures are distributed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlab.functions.codes import log10_positive, pow10
from cohortlab.functions.hashing import seeded_uniform
from cohortlab.operators import profile
from cohortlab.operators.integrate import FULL_COLUMNS
from cohortlab.operators.stats import exact_median
from cohortlab.plans.common import census_tables, learn_people, wide_table
from cohortlab.plans.integration_sql import WIDE_TABLE_SQL
from cohortlab.sources.tables import stored_once

# Seed of the horizontal jitter; the vertical one uses the next seed.
JITTER_SEED = 42
JITTER_METRES = 1000.0
KDE_POINTS = 500
AGE_GRID = (15.0, 115.0)


def profile_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Type and missing cells of every column of the wide learn table."""
    return profile.profile_table(wide_table(spark, base_dir, ("learn",)))


def profile_missing_by_cohort(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows and missing cells per split, activity type and column of the wide
    table before any imputation: where the cohort imputers have work to do.
    Set beside ``missing_after_imputation`` to see what they filled."""
    return profile.missing_by_group(wide_table(spark, base_dir))


# Missing cells per split, activity type and wide-table column.
PROFILE_MISSING_BY_COHORT_SQL = "WITH w AS ({wide})\n".format(wide=WIDE_TABLE_SQL) + "\nUNION ALL\n".join(
    f"SELECT split, activity_type, '{c}' AS column_name, count(*) AS rows, count_if({c} IS NULL) AS missing "
    "FROM w GROUP BY split, activity_type"
    for c in FULL_COLUMNS
    if c not in ("split", "primary_key")
)


def profile_cardinality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct non-NULL values of every wide-table column per split."""
    return profile.distinct_counts(wide_table(spark, base_dir), ["split"])


def approx_cardinality(spark: SparkSession, base_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimates of distinct values of every wide-table column
    over both splits: one cheap pass to spot identifier-like columns."""
    wide = wide_table(spark, base_dir).drop("split")
    return profile.distinct_counts(wide, [], approx_rsd=rsd).withColumnRenamed("n_distinct", "approx_distinct")


def summary_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, mean, median, minimum and maximum of the label per activity
    type and over everyone."""
    return profile.summary_by_group(learn_people(spark, base_dir), "target", "activity_type")


SUMMARY_STATS_SQL = """
WITH l AS (SELECT DISTINCT * FROM learn_people),
g AS (SELECT activity_type, target FROM l UNION ALL SELECT 'ALL', target FROM l)
SELECT activity_type, count(target) AS n, avg(target) AS mean, median(target) AS median,
       min(target) AS min, max(target) AS max
FROM g GROUP BY activity_type
"""


def value_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Frequency and percentage of each occupation code among labelled people."""
    return profile.value_shares(learn_people(spark, base_dir), "Occupation_42")


VALUE_COUNTS_SQL = """
WITH l AS (SELECT DISTINCT * FROM learn_people),
c AS (SELECT Occupation_42, count(*) AS cnt FROM l WHERE Occupation_42 IS NOT NULL GROUP BY 1),
t AS (SELECT sum(cnt) AS total FROM c)
SELECT Occupation_42, cnt AS count,
       CAST((cnt * 20000 + total) // (2 * total) AS DOUBLE) / 100 AS pct
FROM c, t
"""

CATEGORY_COLUMNS = ["sex", "activity_type", "HIGHEST_DIPLOMA"]


def compare_category_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Learn and test counts of each category of sex, activity and diploma."""
    t = census_tables(spark, base_dir)
    return profile.category_counts_by_split(
        {"learn": t["learn_people"].distinct(), "test": t["test_people"].distinct()},
        CATEGORY_COLUMNS,
        ["learn", "test"],
    )


COMPARE_CATEGORY_COUNTS_SQL = """
WITH s AS (
  SELECT 'learn' AS sp, sex, activity_type, HIGHEST_DIPLOMA FROM (SELECT DISTINCT * FROM learn_people)
  UNION ALL
  SELECT 'test', sex, activity_type, HIGHEST_DIPLOMA FROM (SELECT DISTINCT * FROM test_people)
),
u AS (
  SELECT sp, 'sex' AS column_name, sex AS value FROM s
  UNION ALL SELECT sp, 'activity_type', activity_type FROM s
  UNION ALL SELECT sp, 'HIGHEST_DIPLOMA', HIGHEST_DIPLOMA FROM s
)
SELECT column_name, value, count(*) FILTER (WHERE sp = 'learn') AS learn_count,
       count(*) FILTER (WHERE sp = 'test') AS test_count
FROM u WHERE value IS NOT NULL GROUP BY column_name, value
"""

COHORT_MEASURES = {
    "earnings": ("Earnings_current", "type1_1"),
    "pension": ("RETIREMENT_INCOME", "type2_1"),
}


def compare_cohort_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, mean and median of employees' earnings and retirees' pensions
    in learn and in test."""
    measures = [col for col, _ in COHORT_MEASURES.values()]
    cohorts = F.col("activity_type").isin(*[act for _, act in COHORT_MEASURES.values()])
    # Several figures read these rows: the wide table is built once for them.
    wide = stored_once(wide_table(spark, base_dir).filter(cohorts).select("split", "activity_type", *measures), "cohort_measures")
    parts = [
        wide.filter(F.col("activity_type") == act).select(
            F.lit(name).alias("measure"), "split", F.col(col).alias("__v")
        )
        for name, (col, act) in COHORT_MEASURES.items()
    ]
    values = parts[0]
    for p in parts[1:]:
        values = values.unionByName(p)
    aggs = values.groupBy("measure", "split").agg(F.count("__v").alias("n"), F.avg("__v").alias("mean"))
    med = exact_median(values, "__v", ["measure", "split"]).drop("n")
    skeleton = spark.createDataFrame(
        [(m, s) for m in COHORT_MEASURES for s in ("learn", "test")], "measure string, split string"
    )
    out = skeleton.join(aggs, on=["measure", "split"], how="left").join(med, on=["measure", "split"], how="left")
    return out.select(
        "measure", "split", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"), "mean", "median"
    )


COMPARE_COHORT_STATS_SQL = f"""
WITH w AS ({WIDE_TABLE_SQL}),
m AS (
  SELECT 'earnings' AS measure, split, Earnings_current AS v FROM w WHERE activity_type = 'type1_1'
  UNION ALL
  SELECT 'pension', split, RETIREMENT_INCOME FROM w WHERE activity_type = 'type2_1'
),
k AS (SELECT * FROM (VALUES ('earnings'), ('pension')) a(measure), (VALUES ('learn'), ('test')) b(split))
SELECT k.measure, k.split, count(m.v) AS n, avg(m.v) AS mean, median(m.v) AS median
FROM k LEFT JOIN m ON k.measure = m.measure AND k.split = m.split
GROUP BY k.measure, k.split
"""


def zone_centroids(spark: SparkSession, base_dir: str) -> DataFrame:
    """People and mean commune coordinates per urban area and split."""
    wide = wide_table(spark, base_dir)
    return (
        wide.dropna(subset=["AAV2020", "X", "Y"])
        .groupBy("split", "AAV2020")
        .agg(F.count(F.lit(1)).alias("n_obs"), F.avg("X").alias("X_mean"), F.avg("Y").alias("Y_mean"))
    )


ZONE_CENTROIDS_SQL = f"""
SELECT split, AAV2020, count(*) AS n_obs, avg(X) AS X_mean, avg(Y) AS Y_mean
FROM ({WIDE_TABLE_SQL}) w
WHERE AAV2020 IS NOT NULL AND X IS NOT NULL AND Y IS NOT NULL
GROUP BY split, AAV2020
"""


def zone_weights(spark: SparkSession, base_dir: str) -> DataFrame:
    """Marker size per urban area relative to the largest area of both splits."""
    zones = zone_centroids(spark, base_dir)
    # One row per (split, area): a table bounded by the number of areas.
    largest = F.max("n_obs").over(Window.partitionBy())
    return zones.select(
        "split", "AAV2020", "n_obs", (F.sqrt(F.col("n_obs") / largest) * 500 + 3).alias("weight")
    )


ZONE_WEIGHTS_SQL = f"""
WITH z AS ({ZONE_CENTROIDS_SQL})
SELECT split, AAV2020, n_obs, sqrt(n_obs / max(n_obs) OVER ()) * 500 + 3 AS weight FROM z
"""


def zone_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows placed, number of areas and largest area per split."""
    return zone_centroids(spark, base_dir).groupBy("split").agg(
        F.sum("n_obs").cast("bigint").alias("total_rows"),
        F.count(F.lit(1)).cast("bigint").alias("zones"),
        F.max("n_obs").cast("bigint").alias("largest"),
    )


ZONE_COVERAGE_SQL = f"""
WITH z AS ({ZONE_CENTROIDS_SQL})
SELECT split, sum(n_obs) AS total_rows, count(*) AS zones, max(n_obs) AS largest FROM z GROUP BY split
"""


def histogram(spark: SparkSession, base_dir: str, bins: int = 50) -> DataFrame:
    """The label in 50 equal-width bins from its minimum to its maximum."""
    return profile.equal_width_histogram(learn_people(spark, base_dir), "target", bins)


HISTOGRAM_SQL = """
WITH v AS (SELECT target AS x FROM (SELECT DISTINCT * FROM learn_people) WHERE target IS NOT NULL AND NOT isnan(target)),
r AS (SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
             CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi FROM v),
b AS (SELECT CAST(range AS INTEGER) + 1 AS bin FROM range(50)),
c AS (SELECT least(CAST(floor((x - lo) / ((hi - lo) / 50)) AS INTEGER) + 1, 50) AS bin, count(*) AS cnt
      FROM v, r GROUP BY 1)
SELECT b.bin, lo + (b.bin - 1) * ((hi - lo) / 50) AS "left", lo + b.bin * ((hi - lo) / 50) AS "right",
       coalesce(c.cnt, 0) AS count
FROM b CROSS JOIN r LEFT JOIN c ON b.bin = c.bin
"""


def box_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quartiles, whiskers and outlying points of the label per activity type."""
    return profile.box_figures(learn_people(spark, base_dir), "target", "activity_type")


BOX_SUMMARY_SQL = """
WITH l AS (SELECT DISTINCT * FROM learn_people),
q AS (SELECT activity_type, quantile_cont(target, 0.25) AS q1, quantile_cont(target, 0.5) AS median,
             quantile_cont(target, 0.75) AS q3 FROM l GROUP BY 1),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lf, q3 + 1.5 * (q3 - q1) AS hf FROM q),
w AS (SELECT f.activity_type, min(target) FILTER (WHERE target >= lf) AS wl,
             max(target) FILTER (WHERE target <= hf) AS wh
      FROM l JOIN f ON l.activity_type IS NOT DISTINCT FROM f.activity_type GROUP BY 1),
n AS (SELECT w.activity_type, count(*) FILTER (WHERE target < wl OR target > wh) AS nb
      FROM l JOIN w ON l.activity_type IS NOT DISTINCT FROM w.activity_type GROUP BY 1)
SELECT f.activity_type, q1, median, q3, wl AS whisker_low, wh AS whisker_high, nb AS n_beyond
FROM f JOIN w ON f.activity_type IS NOT DISTINCT FROM w.activity_type
       JOIN n ON f.activity_type IS NOT DISTINCT FROM n.activity_type
"""


def kernel_density(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gaussian density of age per split on 500 points from 15 to 115."""
    t = census_tables(spark, base_dir)
    ages = t["learn_people"].distinct().select(F.lit("learn").alias("split"), "AGE_2018").unionByName(
        t["test_people"].distinct().select(F.lit("test").alias("split"), "AGE_2018")
    )
    grid = profile.fixed_grid(spark, ["learn", "test"], "split", AGE_GRID[0], AGE_GRID[1], KDE_POINTS)
    return profile.gaussian_kde(ages, "AGE_2018", "split", grid)


KERNEL_DENSITY_SQL = """
WITH v AS (
  SELECT 'learn' AS split, CAST(AGE_2018 AS DOUBLE) AS x FROM (SELECT DISTINCT * FROM learn_people) WHERE AGE_2018 IS NOT NULL
  UNION ALL
  SELECT 'test', CAST(AGE_2018 AS DOUBLE) FROM (SELECT DISTINCT * FROM test_people) WHERE AGE_2018 IS NOT NULL
),
s AS (SELECT split, count(*) AS n, stddev_samp(x) * pow(count(*), -0.2) AS b FROM v GROUP BY 1
      HAVING count(*) >= 2 AND stddev_samp(x) > 0),
g AS (SELECT CAST(range AS INTEGER) AS point, 15.0 + range * (100.0 / 499) AS x FROM range(500))
SELECT s.split, g.point, g.x, sum(exp(-pow(g.x - v.x, 2) / (2 * b * b))) / (n * b * sqrt(2 * pi())) AS density
FROM s JOIN v ON s.split = v.split CROSS JOIN g
GROUP BY s.split, g.point, g.x, n, b
"""


def _employed_log_earnings(wide: DataFrame) -> DataFrame:
    return wide.filter((F.col("activity_type") == "type1_1") & (F.col("Earnings_current") > 0)).select(
        "split", "primary_key", "Earnings_current", log10_positive("Earnings_current").alias("log10_earnings")
    )


def log_scale(spark: SparkSession, base_dir: str) -> DataFrame:
    """Base-10 logarithms of employed people's positive earnings, and back."""
    logs = _employed_log_earnings(wide_table(spark, base_dir))
    return logs.withColumn("back", pow10("log10_earnings"))


LOG_SCALE_SQL = f"""
SELECT split, primary_key, Earnings_current, log10(Earnings_current) AS log10_earnings,
       pow(10, log10(Earnings_current)) AS back
FROM ({WIDE_TABLE_SQL}) w
WHERE activity_type = 'type1_1' AND Earnings_current > 0
"""


def kernel_density_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gaussian density of log10 earnings of employed people per split, on a
    grid shared by both splits and mapped back to earnings."""
    logs = stored_once(_employed_log_earnings(wide_table(spark, base_dir)).select("split", "log10_earnings"), "log_earnings")
    per_split = logs.groupBy("split").agg(F.min("log10_earnings").alias("lo"), F.max("log10_earnings").alias("hi"))
    # Two rows at most: the grid needs both splits' ranges.
    ranges = per_split.collect()
    if len(ranges) < 2:
        return spark.createDataFrame([], "split string, point int, earnings double, density double")
    lo = min(r["lo"] for r in ranges)
    hi = max(r["hi"] for r in ranges)
    grid = profile.fixed_grid(spark, ["learn", "test"], "split", lo, hi, KDE_POINTS)
    dens = profile.gaussian_kde(logs, "log10_earnings", "split", grid)
    return dens.select("split", "point", pow10("x").alias("earnings"), "density")


KERNEL_DENSITY_LOG_SQL = f"""
WITH v AS (SELECT split, log10(Earnings_current) AS x FROM ({WIDE_TABLE_SQL}) w
           WHERE activity_type = 'type1_1' AND Earnings_current > 0),
r AS (SELECT min(x) AS lo, max(x) AS hi, count(DISTINCT split) AS ns FROM v),
s AS (SELECT split, count(*) AS n, stddev_samp(x) * pow(count(*), -0.2) AS b FROM v GROUP BY 1
      HAVING count(*) >= 2 AND stddev_samp(x) > 0),
g AS (SELECT CAST(range AS INTEGER) AS point, lo + range * ((hi - lo) / 499) AS x
      FROM range(500), r WHERE ns = 2)
SELECT s.split, g.point, pow(10, g.x) AS earnings,
       sum(exp(-pow(g.x - v.x, 2) / (2 * b * b))) / (n * b * sqrt(2 * pi())) AS density
FROM s JOIN v ON s.split = v.split CROSS JOIN g
GROUP BY s.split, g.point, g.x, n, b
"""


def jitter_points(spark: SparkSession, base_dir: str, seed: int = JITTER_SEED, spread: float = JITTER_METRES) -> DataFrame:
    """Commune points of the main urban area spread by bounded, seeded noise
    so that people of one commune do not overlap on a map."""
    wide = wide_table(spark, base_dir, ("learn",))
    pts = wide.filter((F.col("AAV2020") == "001")).dropna(subset=["X", "Y", "target"])
    dx = (2 * seeded_uniform(seed, "primary_key") - 1) * F.lit(spread)
    dy = (2 * seeded_uniform(seed + 1, "primary_key") - 1) * F.lit(spread)
    return pts.select(
        "primary_key", "X", "Y", "target", (F.col("X") + dx).alias("X_jit"), (F.col("Y") + dy).alias("Y_jit")
    )


def _u_sql(seed: int) -> str:
    return f"(CAST('0x' || substr(md5('{seed}:' || CAST(primary_key AS VARCHAR)), 1, 8) AS BIGINT) / 4294967296.0)"


JITTER_POINTS_SQL = f"""
SELECT primary_key, X, Y, target,
       X + (2 * {_u_sql(JITTER_SEED)} - 1) * 1000.0 AS X_jit,
       Y + (2 * {_u_sql(JITTER_SEED + 1)} - 1) * 1000.0 AS Y_jit
FROM ({WIDE_TABLE_SQL}) w
WHERE split = 'learn' AND AAV2020 = '001' AND X IS NOT NULL AND Y IS NOT NULL AND target IS NOT NULL
"""

PROFILE_CARDINALITY_SQL = f"""
WITH w AS ({WIDE_TABLE_SQL}),
d AS (SELECT split, count(DISTINCT COLUMNS(* EXCLUDE (split))) FROM w GROUP BY split)
UNPIVOT d ON COLUMNS(* EXCLUDE (split)) INTO NAME column_name VALUE n_distinct
"""
