"""Groups of vectors with a high cosine, by NN-descent.

1. Equal vectors form a class, which counts once.
2. Random planes cut the space into cells, in several tables. All vectors of a cell are compared: their nearest ones start
   a neighbour graph, and ties connect all that links connect within the cell, however many links a vector has.
3. Each round proposes the neighbours of neighbours and keeps the nearest ones, until the graph stops improving.
4. Ties and the graph's links give components. Tables of new planes check all links that they hold, and join components
   with links between them, until none is left. The number of tables grows with the planes that larger inputs need.
5. Blocks of vectors count all links within each component exactly.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.llm.components import connected_components
from cohortlab.llm.storage import stored
from cohortlab.llm.vectors import by_length, matrix, unit, usable, vector_rows

log = logging.getLogger("cohortlab.vectors")

#: Nearest vectors in a list, and in one that is full of links.
NEIGHBOURS, MOST_NEIGHBOURS = 8, 16
#: Neighbours further than this below the threshold lead to no links and are not kept.
SLACK = 0.2
CELL_ROWS, PART_ROWS, BLOCK_ROWS = 128, 1024, 2048
#: Tables at least, and the largest chance that two vectors linked at the threshold share no cell of any table.
TABLES, MISSED = 16, 1e-4
EDGE_SCHEMA = "a long, b long, cosine double"


def edge_batch(a: np.ndarray, b: np.ndarray, cosine: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), pa.array(cosine)], ["a", "b", "cosine"])


def planes_and_tables(count: int, threshold: float) -> tuple[int, int]:
    """Planes per table for cells of about CELL_ROWS vectors, and as many tables as keep the chance to miss a link at MISSED.

    No planes and one table, which compares all vectors, for thresholds so low that planes do not tell links from others.
    """
    planes = max(1, int(np.ceil(np.log2(max(count, 2) / CELL_ROWS))))
    together = (1 - np.arccos(np.clip(threshold, -1, 1)) / np.pi) ** planes
    if together * 2**planes <= 1:
        return 0, 1
    return planes, max(TABLES, int(np.ceil(np.log(MISSED) / np.log1p(-min(together, 0.999)))))


def spanning_ties(linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows that connect the same rows as the symmetric matrix `linked` does, one less than rows in each group."""
    open_, ones, others = linked.any(1), [], []
    while open_.any():
        first = int(open_.argmax())
        open_[first], edge = False, np.array([first])
        while len(edge):
            edge = np.flatnonzero(linked[edge].any(0) & open_)
            open_[edge] = False
            ones.append(np.full(len(edge), first))
            others.append(edge)
    return np.concatenate([np.zeros(0, int), *ones]), np.concatenate([np.zeros(0, int), *others])


def compare_cells(classes: DataFrame, count: int, threshold: float, seed: int, least: float | None = None) -> DataFrame:
    """Compare the vectors on the same side of all planes of a table.

    Rows without a cosine are ties: pairs connected by links. Classes with a component get ties to other components only.
    With `least`, up to NEIGHBOURS near vectors for each are added, with their cosines.
    """
    planes, tables = planes_and_tables(count, threshold)

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in by_length(batch.column("vector")):
                part = batch.take(pa.array(rows))
                vectors = matrix(part.column("vector"))
                for table in range(tables):
                    normals = np.random.default_rng([seed, table, vectors.shape[1]]).standard_normal((vectors.shape[1], planes))
                    cells = (vectors @ normals > 0) @ (1 << np.arange(planes)) * tables + table
                    yield pa.RecordBatch.from_arrays([*part.columns, pa.array(cells)], [*part.schema.names, "cell"])

    coded = classes.select("class_id", "component", "vector").mapInArrow(code, "class_id long, component long, vector array<double>, cell long")
    coded = coded.withColumn("length", F.size("vector"))
    large = coded.groupBy("cell", "length").agg(F.ceil(F.count("*") / PART_ROWS).alias("parts")).filter("parts > 1")
    dealt = coded.join(F.broadcast(large), ["cell", "length"], "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    # each pair of parts of a large cell is a task
    dealt = dealt.withColumn("own", F.pmod(F.xxhash64("class_id", "cell"), "parts"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    dealt = dealt.withColumn("one", F.least("own", "other")).withColumn("two", F.greatest("own", "other"))

    def compare(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches).combine_chunks()
        ids, vectors = rows["class_id"].to_numpy(), unit(matrix(rows["vector"].combine_chunks()))
        cosines = vectors @ vectors.T
        np.fill_diagonal(cosines, -2)
        if key[2] != key[3]:
            own = rows["own"].to_numpy()
            cosines[own[:, None] == own] = -2
        linked = cosines >= threshold
        if rows["component"].null_count == 0:
            component = rows["component"].to_numpy()
            linked &= component[:, None] != component
        a, b = spanning_ties(linked | linked.T)
        yield pa.RecordBatch.from_arrays([pa.array(ids[a]), pa.array(ids[b]), pa.nulls(len(a), pa.float64())], ["a", "b", "cosine"])
        if least is not None:
            near = cosines >= least
            if len(ids) > NEIGHBOURS:
                near &= cosines >= np.partition(cosines, -NEIGHBOURS, axis=1)[:, -NEIGHBOURS, None]
            a, b = np.nonzero(near)
            yield edge_batch(ids[a], ids[b], cosines[a, b])

    return stored(dealt.groupBy("cell", "length", "one", "two").applyInArrow(compare, EDGE_SCHEMA), "compared")


def nearest(edges: DataFrame, threshold: float) -> DataFrame:
    """The NEIGHBOURS nearest vectors of each; a list that links fill is enlarged by further links."""
    order = Window.partitionBy("a").orderBy(F.desc("cosine"), "b")
    once = edges.groupBy("a", "b").agg(F.max("cosine").alias("cosine"))
    size = F.when(F.col("cosine") >= threshold, MOST_NEIGHBOURS).otherwise(NEIGHBOURS)
    return once.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= size).drop("rank")


def refine(graph: DataFrame, classes: DataFrame, least: float, threshold: float) -> DataFrame:
    """NN-descent: neighbours of neighbours replace further ones until the graph is stable."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                a, b = (batch.column(i).to_numpy() for i in (0, 1))
                for rows in by_length(batch.column(2)):
                    part = batch.take(pa.array(rows))
                    cosine = (unit(matrix(part.column(2))) * unit(matrix(part.column(3)))).sum(1)
                    yield edge_batch(a[rows][cosine >= least], b[rows][cosine >= least], cosine[cosine >= least])

    vectors, last = classes.select("class_id", "vector"), None
    while True:
        graph = stored(nearest(graph, threshold), "neighbours")
        now = graph.agg(F.count("*"), F.coalesce(F.sum("cosine"), F.lit(0.0))).first()
        if last and now[0] <= last[0] * 1.001 and now[1] <= last[1] * 1.001:
            return graph
        last = now
        onward = graph.select(F.col("a").alias("b"), F.col("b").alias("c"))
        pairs = graph.join(onward, "b").filter("a != c").select(F.least("a", "c").alias("a"), F.greatest("a", "c").alias("b")).distinct()
        pairs = pairs.join(graph, ["a", "b"], "left_anti")
        ends = pairs.join(vectors.toDF("a", "one"), "a").join(vectors.toDF("b", "two"), "b").select("a", "b", "one", "two")
        found = ends.mapInArrow(measure, EDGE_SCHEMA)
        found = stored(found, "proposals")
        graph = graph.unionByName(found).unionByName(found.select(F.col("b").alias("a"), F.col("a").alias("b"), "cosine"))


def count_links(classes: DataFrame, components: DataFrame, threshold: float) -> DataFrame:
    """(class_id, linked): rows of other classes in the same component that are linked with the class."""
    members = classes.join(components.withColumnRenamed("node", "class_id"), "class_id").select("component", "class_id", "rows", "vector")
    blocks = members.groupBy("component").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("blocks"))
    own = members.join(blocks, "component").withColumn("own", F.pmod(F.xxhash64("class_id"), "blocks"))
    tasks = own.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "component", "class_id", "rows", "vector", "own", F.least("own", "other").alias("one"), F.greatest("own", "other").alias("two")
    )

    def count(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches).combine_chunks()
        ids, sizes, vectors = rows["class_id"].to_numpy(), rows["rows"].to_numpy(), unit(matrix(rows["vector"].combine_chunks()))
        first = rows["own"].to_numpy() == key[1].as_py()
        if key[1] == key[2]:
            linked = vectors @ vectors.T >= threshold
            np.fill_diagonal(linked, False)
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(linked @ sizes)], ["class_id", "linked"])
        else:
            linked = vectors[first] @ vectors[~first].T >= threshold
            yield pa.RecordBatch.from_arrays([pa.array(ids[first]), pa.array(linked @ sizes[~first])], ["class_id", "linked"])
            yield pa.RecordBatch.from_arrays([pa.array(ids[~first]), pa.array(linked.T @ sizes[first])], ["class_id", "linked"])

    found = tasks.groupBy("component", "one", "two").applyInArrow(count, "class_id long, linked long")
    return found.groupBy("class_id").agg(F.sum("linked").alias("linked"))


def link_components(classes: DataFrame, threshold: float) -> DataFrame:
    """(node, component) of all classes that have links."""
    count, seed = classes.count(), 0
    compared = compare_cells(classes.withColumn("component", F.lit(None).cast("long")), count, threshold, seed, threshold - SLACK)
    graph = refine(compared.filter("cosine is not null"), classes, threshold - SLACK, threshold)
    ties = compared.filter("cosine is null").unionByName(graph.filter(F.col("cosine") >= threshold)).select("a", "b")
    while True:
        components = stored(connected_components(ties), "components")
        placed = classes.join(components.withColumnRenamed("node", "class_id"), "class_id", "left")
        seed += 1
        missed = compare_cells(placed.withColumn("component", F.coalesce("component", "class_id")), count, threshold, seed)
        joined, lost = components.filter("node != component").count(), missed.count()
        log.info("audit %d: recall %.5f of the links that groups need", seed, joined / max(joined + lost, 1))
        if not lost:
            return components
        ties = components.toDF("a", "b").unionByName(missed.select("a", "b"))


def similar_vectors(
    table: DataFrame, threshold: float = 0.95, id_column: str = "vec_id", vector_column: str = "embedding"
) -> DataFrame:
    """Link vectors with a cosine of at least `threshold`, in double precision.

    One row per input row: vec_id, n_links (other rows linked with it), component_id (the smallest vec_id reachable by
    links, its own included), kept (vec_id = component_id). Vectors that are null, empty, zero or hold null or non-finite
    components are linked with nothing, nor are vectors of different lengths. Rows that repeat an id are vectors of their
    own. Null ids are larger than any other. An empty table gives an empty result. Other columns are not read.
    """
    rows = vector_rows(table, id_column, vector_column)
    good = usable(F.col("vector")) & F.exists("vector", lambda x: x != 0)
    rows = stored(rows.withColumn("class_id", F.when(good, F.xxhash64("vector"))), "vectors")
    classes = rows.filter("class_id is not null").groupBy("class_id").agg(
        F.count("*").alias("rows"), F.min("vec_id").alias("least"), F.first("vector").alias("vector")
    )
    classes = stored(classes, "classes")
    components = link_components(classes, threshold)
    linked = count_links(classes, components, threshold)
    grouped = classes.select("class_id", "rows", "least").join(components.withColumnRenamed("node", "class_id"), "class_id", "left")
    grouped = grouped.withColumn("component", F.coalesce("component", "class_id"))
    first = grouped.groupBy("component").agg(F.min("least").alias("component_id"))
    named = grouped.join(first, "component").join(linked, "class_id", "left").select(
        "class_id", "component_id", (F.coalesce("linked", F.lit(0)) + F.col("rows") - 1).alias("n_links")
    )
    found = rows.filter("class_id is not null").select("vec_id", "class_id").join(named, "class_id").select("vec_id", "n_links", "component_id")
    alone = rows.filter("class_id is null").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return found.unionByName(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
