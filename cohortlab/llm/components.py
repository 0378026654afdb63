"""Connected components of graphs of any size, as Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.llm.storage import delete_folder, new_folder
from cohortlab.sources.tables import write_snapshot


def _hook(pairs: DataFrame, larger_only: bool, folder: str) -> DataFrame:
    """Link the neighbours of each node `a` (or only the larger ones) to the smallest of them and the node itself.

    Each node's smallest neighbour is stored first. The join then has no grouped side, so that Spark sends the table to all
    tasks while it is small, and splits the neighbours of a node that has very many when it is not.
    """
    least = write_snapshot(pairs.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least")), folder)
    linked = pairs.join(least, "a")
    if larger_only:
        return linked.filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return linked.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
        least.select("a", F.col("least").alias("b"))
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of `edges` (a long, b long); a component is named after its smallest node.

    Nodes are linked to their smallest neighbour, first from larger and then from smaller nodes, until nothing changes: the
    number of rounds grows with the logarithm of the longest path. Each round's tables are deleted when the next one is
    stored.
    """
    spark, before = edges.sparkSession, None
    graph = edges.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    while True:
        folder = new_folder(spark, "graph")
        both = graph.unionByName(graph.select(F.col("b").alias("a"), F.col("a").alias("b")))
        hooked = _hook(_hook(both, True, f"{folder}/larger"), False, f"{folder}/all")
        graph = write_snapshot(hooked.filter("a != b").distinct(), f"{folder}/links")
        ends = graph.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).unionByName(
            graph.select(F.col("b").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down"))
        )
        nodes = write_snapshot(ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down")), f"{folder}/nodes")
        if before:
            delete_folder(spark, before)
        before = folder
        if nodes.filter("up > 1 or up > 0 and down > 0").isEmpty():  # every node has one smaller neighbour, or is the smallest
            return graph.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                nodes.filter("up = 0").select("node", F.col("node").alias("component"))
            )
