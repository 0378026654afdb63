"""Vector search and groups against all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from cohortlab.llm import similar_vectors, top_k
from tests.llm.test_near_copies import smallest_reachable

SCHEMA = "vec_id long, embedding array<float>, class_id int, vector string"


@pytest.fixture(scope="module")
def vectors():
    """Made-up vectors: lone ones, clusters around common centres, repeated ones, and unusable ones."""
    rng = np.random.default_rng(2)
    points = [*rng.standard_normal((300, 16))]
    for size, spread in ((2, 0.1), (30, 0.2), (60, 0.28)):
        centre = rng.standard_normal(16)
        points += [centre + spread * rng.standard_normal(16) for _ in range(size)]
    rows = [(i, np.float32(point).tolist()) for i, point in enumerate(points)]
    rows += [(1000 + i, rows[320][1]) for i in range(5)]
    return rows, [(2000, None), (2001, [0.0] * 16), (2002, [float("nan")] * 16), (2003, [None, *[1.0] * 15]), (2004, []), (2005, [float("inf")] * 16), (2050, [1.0, 2.0])]


def frame(spark, rows):
    return spark.createDataFrame([(*row, 1, "x") for row in rows], SCHEMA).repartition(3)


@pytest.mark.parametrize("block, cell", [(2048, 128), (16, 128), (2048, 8)])
def test_groups_equal_all_pairs(spark, vectors, block, cell, monkeypatch, caplog):
    monkeypatch.setattr(similar_vectors, "BLOCK_ROWS", block)
    monkeypatch.setattr(similar_vectors, "CELL_ROWS", cell)
    caplog.set_level("INFO", "cohortlab.vectors")
    monkeypatch.setattr(similar_vectors, "PART_ROWS", max(32, block))
    good, bad = vectors
    points = np.array([v for _, v in good], float)
    points /= np.linalg.norm(points, axis=1)[:, None]
    linked = points @ points.T >= 0.95
    np.fill_diagonal(linked, False)
    ids = np.array([i for i, _ in good])
    component = smallest_reachable(ids.tolist(), [(int(ids[a]), int(ids[b])) for a, b in np.argwhere(linked)])
    wanted = {int(i): (int(n), component[int(i)]) for i, n in zip(ids, linked.sum(1))} | {i: (0, i) for i, _ in bad}
    found = similar_vectors.similar_vectors(frame(spark, good + bad)).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in found} == wanted
    assert len(found) == len(wanted) and all(r.kept == (r.vec_id == r.component_id) for r in found)
    assert similar_vectors.planes_and_tables(len(points), 0.95)[0] > 0
    recalls = [record.args[1] for record in caplog.records]
    assert recalls[0] > 0.95 and recalls[-1] == 1


def test_groups_with_many_near_copies_are_joined(spark):
    """Two groups of twelve near copies, linked with each other, beside a much larger group."""
    rng = np.random.default_rng(4)
    one, two, far = np.eye(16)[0], 0.97 * np.eye(16)[0] + np.sqrt(1 - 0.97**2) * np.eye(16)[1], np.eye(16)[2]
    points = [centre + 1e-4 * rng.standard_normal(16) for centre, size in ((one, 12), (two, 12), (far, 800)) for _ in range(size)]
    found = similar_vectors.similar_vectors(frame(spark, [(i, point.tolist()) for i, point in enumerate(points)])).collect()
    assert {(r.component_id, r.n_links) for r in found if r.vec_id < 24} == {(0, 23)}
    assert {(r.component_id, r.n_links) for r in found if r.vec_id >= 24} == {(24, 799)}


@pytest.mark.parametrize("count", [10**4, 10**6, 10**8])
def test_tables_hold_lone_links_at_any_size(count):
    planes, tables = similar_vectors.planes_and_tables(count, 0.95)
    assert (1 - (1 - np.arccos(0.95) / np.pi) ** planes) ** tables <= 1e-4
    assert count / 2**planes <= 128


@pytest.mark.parametrize("leaf, block", [(256, 16_384), (8, 64)])
def test_search_equals_all_scores(spark, vectors, leaf, block, monkeypatch):
    monkeypatch.setattr(top_k, "LEAF", leaf)
    monkeypatch.setattr(top_k, "CANDIDATE_BLOCK", block)
    monkeypatch.setattr(top_k, "QUERY_BLOCK", 16)
    good, bad = vectors
    table = frame(spark, [*good, *bad, good[7]])
    whole = {i: np.floor(256 * np.array(v, float)).astype(int) for i, v in good}
    wanted = set()
    for query in (i for i in whole if i % 10 == 0):
        scores = sorted((-int(whole[query] @ v), i) for i, v in whole.items() if i != query)[:5]
        wanted |= {(query, rank, i, -score) for rank, (score, i) in enumerate(scores, 1)}
    found = top_k.top_k(table, table.filter("vec_id % 10 = 0"))
    assert {tuple(row) for row in found.collect()} == wanted


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert similar_vectors.similar_vectors(empty).count() == 0
    assert top_k.top_k(empty, empty).count() == 0


def test_repeated_neighbours_count_once(spark, monkeypatch):
    """The nearest vector is there eight times, and another id has six different vectors among the best."""
    monkeypatch.setattr(top_k, "LEAF", 4)
    rows = [(0, [1.0, 0.0]), *[(1, [9.0, 0.0])] * 8, *[(2, [8.0 - i / 8, 0.0]) for i in range(6)], *[(i, [8.0 - i, 0.0]) for i in range(3, 8)]]
    table = frame(spark, rows)
    found = top_k.top_k(table, table.filter("vec_id = 0"), scale=8).orderBy("rank").collect()
    assert [(r.vec_id, r.score) for r in found] == [(1, 576), (2, 512), (3, 320), (4, 256), (5, 192)]
