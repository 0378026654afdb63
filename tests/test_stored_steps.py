"""Jobs that learn from a joined table and then apply what they learned build that table once."""

from __future__ import annotations

import re

import pytest

from cohortlab.operators.profile import distinct_counts
from cohortlab.plans import diagnostic_jobs, imputation_jobs, profile_jobs


@pytest.mark.parametrize(
    "job",
    [
        imputation_jobs.bucket_rare_categories, imputation_jobs.donor_group_modes, profile_jobs.compare_cohort_stats,
        profile_jobs.kernel_density_log,
         diagnostic_jobs.share_top_categories,
        diagnostic_jobs.compare_models,
    ],
)
def test_result_reads_the_stored_table_only(spark, small_dir, job):
    assert not [file for file in job(spark, small_dir).inputFiles() if small_dir in file]


def test_distinct_counts_read_the_table_once(spark, capsys):
    rows = spark.createDataFrame([("a", 1, None), ("a", 1, None), (None, 2, None)], "part string, n int, empty string")
    counts = distinct_counts(rows, ["part"])
    assert {tuple(r) for r in counts.collect()} == {("a", "n", 1), ("a", "empty", 0), (None, "n", 1), (None, "empty", 0)}
    counts.explain()
    assert "Join" not in capsys.readouterr().out


def test_labelled_rows_are_shuffled_by_their_key_only(spark, small_dir, monkeypatch, capsys):
    monkeypatch.setattr(diagnostic_jobs, "stored_once", lambda rows, name: rows)
    diagnostic_jobs.labelled_with_roles(spark, small_dir).explain()
    shuffled_by = re.findall(r"hashpartitioning\(([^)]*)\)", capsys.readouterr().out)
    assert shuffled_by and not [columns for columns in shuffled_by if "activity_type" in columns]
