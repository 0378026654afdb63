"""Filter orders against the direct application of every order, in SQL and on small rows."""

from __future__ import annotations

import os
from itertools import permutations

import duckdb
import pytest

from cohortlab.llm import filter_audit, queries

SCHEMA = "doc_id long, text string, source string, hash string, part int"


def applied(rows, marks):
    """Every order applied to (doc_id, source, failed letters)."""
    counts = {}
    for order in permutations("ABCDE"):
        for step, letter in enumerate(order):
            for doc_id, source, failed in rows:
                key = source, "".join(order), step + 1
                kept, removed, redundant, unique, good, toxic = counts.get(key, (0,) * 6)
                gone, fails = bool(set(order[:step]) & set(failed)), letter in failed
                out = fails and not gone
                quality, is_toxic = marks.get(doc_id, (0, 0))
                counts[key] = (
                    kept + (not fails and not gone), removed + out, redundant + (fails and gone), unique + (failed == letter),
                    good + (out and quality), toxic + (out and is_toxic),
                )
    shares = {}
    for (source, order, step), row in counts.items():
        shares[source, order[step - 1]] = shares.get((source, order[step - 1]), 0) + row[1]
    return {key: (*row, shares[key[0], key[1][key[2] - 1]]) for key, row in counts.items()}


def test_small_rows(spark):
    """Made-up texts that fail chosen filters; repeated, empty and null texts; a repeated id."""
    long = " ".join(f"w{i}" for i in range(200))
    docs = [
        (1, long, "a", ""),
        (2, long, "b", "E"),
        (2, long, "b", "E"),
        (3, None, None, "A"),
        (4, "", "a", "AE"),
        (5, "x " * 200, "a", "B"),
        (6, "x\t" * 199 + "|", "a", "BD"),
        (7, "AB " + long, "b", ""),
        (8, "ABCDEFGHIJKLMNOPQRSTUVWXYZ " + long, "b", "C"),
        (9, long + " #", None, "D"),
        (None, long, "a", ""),
        (10, long.replace(" ", "\n\r"), "a", ""),
    ]
    marks = {2: (1, 0), 4: (0, 1), 8: (1, 1)}
    labels = spark.createDataFrame([(2, 1, 0), (4, 0, 1), (8, 0, 1), (8, 1, None), (None, 1, 1)], "doc_id long, quality long, toxic long")
    frame = spark.createDataFrame([(i, text, source, "x", 1) for i, text, source, _ in docs], SCHEMA)
    found = {tuple(r)[:3]: tuple(r)[3:] for r in filter_audit.audit_filters(frame, labels).collect()}
    assert found == applied([(i, source or "", failed) for i, _, source, failed in docs], marks)
    assert filter_audit.audit_filters(frame.limit(0), labels).count() == 0
    assert filter_audit.audit_filters(frame, labels.limit(0)).filter("good_lost > 0").isEmpty()


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_tables_against_sql(spark, data_root, name):
    folder = os.path.join(data_root, name)
    with duckdb.connect() as con:
        for table in ("documents", "labels"):
            con.execute(f"CREATE VIEW {table} AS SELECT * FROM '{folder}/{table}.parquet'")
        expected = con.execute(filter_audit.FILTER_AUDIT_SQL).fetchall()
    assert sorted(tuple(r) for r in queries.audit_quality_filters(spark, folder).collect()) == sorted(expected)
