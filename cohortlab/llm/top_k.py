"""Exact search for the largest inner products with a dual traversal of two cover trees.

Queries and candidates are dealt into blocks; each pair of blocks is one task, which indexes both sides. A node's points
lie within its radius around its centre, which bounds every score between two nodes. A pair of nodes is left out when this
bound is below the worst kth score that the query node's points have so far.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.llm.storage import stored
from cohortlab.llm.vectors import matrix, usable, vector_rows

QUERY_BLOCK, CANDIDATE_BLOCK = 2048, 16_384
LEAF, CENTRES = 256, 24
FOUND_SCHEMA = "query_id long, vec_id long, score long"


@dataclass
class Node:
    """own: points that no child covers."""

    centre: np.ndarray
    radius: float
    own: np.ndarray
    children: list[Node] = field(default_factory=list)

    def points(self) -> np.ndarray:
        return np.concatenate([self.own, *(child.points() for child in self.children)])


def cover_tree(points: np.ndarray, rows: np.ndarray, centre: np.ndarray | None = None) -> Node:
    """Index some rows of `points`. Children cover half their parent's radius and lie further than that from each other."""
    centre = points[rows].mean(0) if centre is None else centre
    radius = float(np.sqrt(((points[rows] - centre) ** 2).sum(1).max()))
    node = Node(centre, radius, rows)
    if len(rows) <= LEAF or radius == 0:
        return node
    skipped = []
    for _ in range(CENTRES):
        if not len(node.own):
            break
        middle = points[node.own[0]]
        near = ((points[node.own] - middle) ** 2).sum(1) <= (radius / 2) ** 2
        if near.sum() >= LEAF // 8:
            node.children.append(cover_tree(points, node.own[near], middle))
            node.own = node.own[~near]
        else:  # a lone point stays with its parent
            skipped.append(node.own[:1])
            node.own = node.own[1:]
    node.own = np.concatenate([node.own, *skipped])
    return node


class Search:
    """The best k candidates of each query, by score and then by smaller id. An id counts once, by its best vector."""

    def __init__(self, queries: np.ndarray, query_ids: np.ndarray, points: np.ndarray, ids: np.ndarray, k: int) -> None:
        self.queries, self.query_ids, self.points, self.ids, self.k = queries, query_ids, points, ids, k
        self.scores = np.full((len(queries), k), -np.inf)
        self.found = np.full((len(queries), k), np.iinfo(np.int64).max)

    def compare(self, queries: np.ndarray, rows: np.ndarray) -> None:
        if not len(queries) or not len(rows):
            return
        scores = self.queries[queries] @ self.points[rows].T
        scores[self.query_ids[queries][:, None] == self.ids[rows]] = -np.inf
        ids = np.unique(self.ids[rows])
        if len(ids) < len(rows):
            order = np.argsort(self.ids[rows], kind="stable")
            scores = np.maximum.reduceat(scores[:, order], np.searchsorted(self.ids[rows][order], ids), axis=1)
        else:
            ids = self.ids[rows]
        better = scores >= np.maximum(self.scores[queries, -1], np.finfo(float).min)[:, None]
        if len(ids) > self.k:
            better &= scores >= np.partition(scores, -self.k, axis=1)[:, -self.k, None]
        for at in np.flatnonzero(better.any(1)):
            query, hits = queries[at], np.flatnonzero(better[at])
            both = np.concatenate([self.scores[query], scores[at, hits]]), np.concatenate([self.found[query], ids[hits]])
            order = np.lexsort((both[1], -both[0]))
            order = order[np.sort(np.unique(both[1][order], return_index=True)[1])][: self.k]
            self.scores[query], self.found[query] = -np.inf, np.iinfo(np.int64).max
            self.scores[query, : len(order)], self.found[query, : len(order)] = both[0][order], both[1][order]

    def run(self, query: Node, other: Node) -> None:
        """Compare all points below two nodes, the most promising pairs first."""
        if score_bound(query, other) < self.scores[query.points(), -1].min():
            return
        for child in query.children:
            self.run(child, other)
        if len(query.own):
            rest = Node(query.centre, query.radius, query.own)
            for child in sorted(other.children, key=lambda child: -score_bound(rest, child)):
                self.run(rest, child)
            self.compare(query.own, other.own)


def score_bound(a: Node, b: Node) -> float:
    """No inner product between two nodes' points is larger."""
    one, two = np.linalg.norm(a.centre), np.linalg.norm(b.centre)
    return a.centre @ b.centre + a.radius * two + b.radius * one + a.radius * b.radius + 1e-9 * (one + a.radius) * (two + b.radius)


def top_k(
    table: DataFrame,
    queries: DataFrame,
    k: int = 5,
    scale: int = 256,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """The k rows of `table` with the largest inner products for each row of `queries`, over floor(scale * component).

    Rows query_id, rank (from 1), vec_id, score; ties go to the smaller vec_id, and fewer candidates give fewer rows. A
    query's own id is no candidate. Vectors that are null, empty or hold null or non-finite components take no part, nor do
    rows without an id. Repeated rows count once; several vectors of one id count by the best of them. Only vectors of equal
    length are compared. Scores must stay below 2**53. Empty tables give an empty result. Other columns are not read.
    """

    def whole(rows: DataFrame) -> DataFrame:
        rows = vector_rows(rows, id_column, vector_column).filter(usable(F.col("vector")) & F.col("vec_id").isNotNull())
        return rows.withColumn("vector", F.transform("vector", lambda x: F.floor(x * scale).cast("double")))

    candidates, asked = stored(whole(table), "candidates"), stored(whole(queries), "queries")
    blocks = -(-candidates.count() // CANDIDATE_BLOCK) or 1
    turns = -(-asked.count() // QUERY_BLOCK) or 1
    place = lambda n, seed: F.pmod(F.xxhash64("vec_id", F.lit(seed)), F.lit(n))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)).cast("array<long>"))
    sides = candidates.select("*", F.lit(0).alias("asked"), place(blocks, 1).alias("block"), every(turns).alias("turn")).unionByName(
        asked.select("*", F.lit(1).alias("asked"), every(blocks).alias("block"), place(turns, 2).alias("turn"))
    )

    def search(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches).combine_chunks()
        vectors, ids = matrix(rows["vector"].combine_chunks()), rows["vec_id"].to_numpy()
        asked = rows["asked"].to_numpy() == 1
        if asked.all() or not asked.any():
            return
        found = Search(vectors[asked], ids[asked], vectors[~asked], ids[~asked], k)
        found.run(cover_tree(found.queries, np.arange(len(found.queries))), cover_tree(found.points, np.arange(len(found.points))))
        query, rank = np.nonzero(np.isfinite(found.scores))
        yield pa.RecordBatch.from_arrays(
            [pa.array(found.query_ids[query]), pa.array(found.found[query, rank]), pa.array(found.scores[query, rank].astype(np.int64))],
            ["query_id", "vec_id", "score"],
        )

    found = sides.withColumn("length", F.size("vector")).groupBy("block", "turn", "length").applyInArrow(search, FOUND_SCHEMA)
    best = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
