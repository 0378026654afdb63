"""Delivered CSV files: what cells keep, what is missing, and codes that match nothing. All cells are made up."""

from __future__ import annotations

import csv
import logging
import os

import pytest
from cohortlab.sources.schemas import SCHEMAS
from cohortlab.sources.tables import MISSING_TOKENS, scan_csv


def write(path, header, rows, line_end="\n"):
    with open(path, "w", newline="", encoding="utf-8") as out:
        csv.writer(out, lineterminator=line_end).writerows([header, *rows])


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
@pytest.mark.parametrize("text", [" NA ", "007", 'say "x", y', "a\nb\r\nc", "a\rb", "é\\n", " both ", "na", "\\", "'"])
def test_text_survives(spark, tmp_path, text, line_end):
    path = str(tmp_path / "t.csv")
    write(path, ["b", "a"], [[token, text] for token in MISSING_TOKENS] + [["x", text]], line_end)
    rows = scan_csv(spark, path).collect()
    assert [(r.a, r.b) for r in rows] == [(text, None)] * len(MISSING_TOKENS) + [(text, "x")]


def test_numbers_keep_their_value(spark, tmp_path):
    path = str(tmp_path / "t.csv")
    write(path, ["CAREER_YEARS", "FORMER_STATUS", "primary_key"], [["34.0", "fs", 9007199254740993], ["", "fs", 2], ["7", "fs", 3]])
    rows = scan_csv(spark, path, SCHEMAS["former_status"]).collect()
    assert [(r.primary_key, r.CAREER_YEARS) for r in rows] == [(9007199254740993, 34), (2, None), (3, 7)]
    write(path, ["CAREER_YEARS", "FORMER_STATUS", "primary_key"], [["34.5", "fs", 1]])
    with pytest.raises(Exception, match="CAST_INVALID_INPUT"):
        scan_csv(spark, path, SCHEMAS["former_status"]).collect()
