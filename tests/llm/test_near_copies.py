"""Near-copy groups against a comparison of all pairs of shingle sets."""

from __future__ import annotations

import re
from itertools import combinations

import numpy as np
import pytest

from cohortlab.llm import near_copies
from cohortlab.llm.components import connected_components
from cohortlab.llm.words import Words

SCHEMA = "doc_id long, text string, bands string, component_id int"


def shingles(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def smallest_reachable(nodes, edges):
    root = {node: node for node in nodes}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in edges:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {node: find(node) for node in nodes}


def brute_force(rows, size, percent):
    sets = [shingles(text, size) for _, text in rows]
    edges = [(i, j) for i, j in combinations(range(len(rows)), 2) if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j])]
    order = sorted(range(len(rows)), key=lambda i: rows[i][0])
    place = {i: at for at, i in enumerate(order)}
    found = smallest_reachable(range(len(rows)), [(place[a], place[b]) for a, b in edges])
    return sorted((rows[i][0], len(sets[i]), rows[order[found[place[i]]]][0]) for i in range(len(rows)))


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: groups whose members differ from a common text by a few words, so that many pairs lie near the threshold."""
    rng = np.random.default_rng(5)
    texts = []
    for group, copies in enumerate([2, 3, 5, 40]):
        base = [f"Word{x}" for x in rng.integers(0, 4000, 120)]
        for _ in range(copies):
            text = [f"new{rng.integers(9999)}" if rng.random() < 0.022 else w for w in base]
            texts.append(" ".join(text))
    texts += [texts[0].upper(), texts[4], texts[4], "one", "ONE", "two words", "two  words\n", "", None, " ", "é " * 500]
    rows = [(int(i), text) for i, text in zip(rng.permutation(len(texts)) * 3, texts)]
    return [*rows, (rows[0][0], rows[0][1]), (rows[1][0], "the same id with another text")]


@pytest.mark.parametrize("block", [512, 8])
@pytest.mark.parametrize("size, percent", [(3, 85), (5, 80)])
def test_same_groups_as_all_pairs(spark, rows, block, size, percent, monkeypatch):
    monkeypatch.setattr(near_copies, "BLOCK_CLASSES", block)
    docs = spark.createDataFrame([(*row, "x", 1) for row in rows], SCHEMA).repartition(3)
    found = near_copies.near_copies(docs, size=size, percent=percent).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in found) == brute_force(rows, size, percent)
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)


def test_registers_merge_and_estimate():
    rng = np.random.default_rng(1)
    a, b = (np.unique(rng.integers(0, 1 << 63, 3000).astype(np.uint64)) for _ in range(2))
    sets = [a, np.concatenate([a[:2000], b[:1000]]), np.union1d(a, b[:1000])]
    words = Words(np.concatenate(sets), np.cumsum([0, *map(len, sets)]))
    registers = near_copies.registers_of(words, 1200)
    assert (registers[2] == np.maximum(registers[0], registers[1])).all()
    assert near_copies.estimated_similarity(registers[0], 3000, registers[1:2], np.array([3000]))[0] == pytest.approx(0.5, abs=0.06)


def test_empty_table(spark):
    assert near_copies.near_copies(spark.createDataFrame([], SCHEMA)).count() == 0


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (200, 201), (201, 200)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    nodes = {x for e in edges for x in e}
    assert found == smallest_reachable(nodes, edges)
