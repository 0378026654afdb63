"""Periodic runs against a word-by-word search on random, regular and odd sequences."""

from __future__ import annotations

import random

import numpy as np
import pytest

from cohortlab.llm.periodic_runs import collapse_runs, find_runs
from cohortlab.llm.words import seeded


def searched(words, min_words):
    """(start, length, period) by comparing words at every distance."""
    found = {}
    for period in range(1, len(words) // 3 + 1):
        i = 0
        while i + period < len(words):
            j = i
            while j + period < len(words) and words[j] == words[j + period]:
                j += 1
            if j > i and j - i + period >= max(min_words, 3 * period):
                found.setdefault((i, j - i + period), period)
            i = max(j, i + 1)
    return sorted(((*stretch, period) for stretch, period in found.items()), key=lambda run: (run[0], run[2]))


def sequences():
    """Made-up sequences of numbers: noise, repeats inside repeats, Fibonacci and Thue-Morse words."""
    rng = random.Random(3)
    noise = lambda size, values: [rng.randrange(values) for _ in range(size)]
    for _ in range(120):
        yield noise(rng.randrange(1, 200), rng.choice([1, 2, 3]))
        yield [x for _ in range(6) for x in noise(rng.randrange(1, 60), rng.choice([2, 50])) * rng.randrange(1, 8)]
        inner = noise(3, 2) * rng.randrange(1, 20) + noise(rng.randrange(5), 4)
        yield noise(5, 3) + inner * rng.randrange(2, 6) + noise(5, 3)
        first, second = [0] * rng.randrange(1, 40) + [1], [0] * rng.randrange(1, 40) + [1]
        yield (first * rng.randrange(1, 5) + second * rng.randrange(1, 4)) * rng.randrange(1, 5)
    short, long = [0], [0, 1]
    for _ in range(11):
        short, long = long, long + short
        yield long * 3
    yield [i.bit_count() % 2 for i in range(700)] * 3


@pytest.mark.parametrize("min_words", [4, 24])
def test_all_runs_are_found(min_words):
    names = seeded(100, 5)
    for words in sequences():
        found = find_runs(names[np.array(words)], len(words), min_words)
        assert [tuple(run) for run in found.tolist()] == searched(words, min_words), words


def test_texts(spark):
    """Several texts share a chunk; runs never reach from one into the next."""
    texts = [None, "", " \n", "a " * 30, "a " * 30, "x " + "a b c\t" * 9 + "a y", "ä ö " * 20_000, "one two three", "a " * 23]
    docs = spark.createDataFrame([(i, text, 1, "x") for i, text in enumerate([*texts, "a " * 30])], "doc_id long, text string, runs int, collapsed string")
    docs = docs.unionByName(docs.filter("doc_id = 3")).unionByName(docs.filter("doc_id = 4").selectExpr("cast(null AS long) AS doc_id", "text", "runs", "collapsed"))
    rows = collapse_runs(docs).collect()
    found = {r.doc_id: (r.n_words, [tuple(run) for run in r.runs], r.collapsed) for r in rows}
    assert len(rows) == 12
    assert found[0] == found[1] == found[2] == (0, [], "")
    assert found[3] == found[4] == found[9] == found[None] == (30, [(0, 30, 1)], "a")
    assert found[5] == (30, [(1, 28, 3)], "x a b c y")
    assert found[6] == (40_000, [(0, 40_000, 2)], "ä ö")
    assert found[7] == (3, [], "one two three") and found[8][1] == []
    assert collapse_runs(docs.limit(0)).count() == 0
