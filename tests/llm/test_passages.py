"""Passage removal against a direct comparison of all windows."""

from __future__ import annotations

import numpy as np
import pytest

from cohortlab.llm import passages, words

SCHEMA = "doc_id long, text string, windows string, bucket int"


def brute_force(rows, size):
    split = [(i, (text or "").encode().split()) for i, text in rows]
    least = {}
    for i, w in split:
        for at in range(len(w) - size + 1 if i is not None else 0):
            key = tuple(w[at : at + size])
            least[key] = min(i, least.get(key, i))
    out = []
    for i, w in split:
        gone = set()
        for at in range(len(w) - size + 1 if i is not None else 0):
            if least[tuple(w[at : at + size])] < i:
                gone.update(range(at, at + size))
        out.append((i, len(w), len(gone), b" ".join(x for k, x in enumerate(w) if k not in gone).decode()))
    return sorted(out, key=str)


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(3)
    word = lambda n: " ".join(f"w{x}" for x in rng.integers(0, 40, n))
    shared, long = word(12), word(400)
    made = [(7 * i % 60, f"{word(i % 9)} {shared if i % 3 else word(5)}\n{word(6)}\t{shared * (i % 5 == 0)}") for i in range(60)]
    # made-up odd rows: null and empty texts, a text and an id twice, no id, letters of several bytes, a long text twice
    return [*made, (60, None), (61, ""), (62, " \n "), (5, shared), (5, shared), (None, shared), (63, "é à ü " * 9), (64, "é à ü " * 9), (65, long), (66, f"x {long} y")]


@pytest.mark.parametrize("chunk", [words.CHUNK_BYTES, 300])
def test_same_as_all_windows_compared(spark, rows, chunk, monkeypatch):
    monkeypatch.setattr(words, "CHUNK_BYTES", chunk)
    docs = spark.createDataFrame([(*row, "x", 1) for row in rows], SCHEMA).repartition(4)
    found = passages.remove_passages(docs, size=5).collect()
    assert sorted(((r.doc_id, r.n_words, r.n_removed, r.kept) for r in found), key=str) == brute_force(rows, 5)
    for row in found:
        spans = [(x["first"], x["last"]) for x in row.removed]
        assert sum(b - a + 1 for a, b in spans) == row.n_removed
        assert all(b + 1 < c for (_, b), (c, _) in zip(spans, spans[1:]))


def test_groups_grow_in_number_with_the_texts(spark, rows, monkeypatch):
    docs = spark.createDataFrame([(*row, "x", 1) for row in rows], SCHEMA)
    size = sum(len((text or "").encode()) for _, text in rows)
    few = passages.parts_for(docs)
    monkeypatch.setattr(passages, "PART_BYTES", 100)
    assert passages.parts_for(docs) == -(-size // 100) > few
    found = passages.remove_passages(docs, size=5).collect()
    assert sorted(((r.doc_id, r.n_words, r.n_removed, r.kept) for r in found), key=str) == brute_force(rows, 5)


def test_empty_table(spark):
    assert passages.remove_passages(spark.createDataFrame([], SCHEMA)).count() == 0
