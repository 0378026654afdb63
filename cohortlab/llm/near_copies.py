"""Near-duplicate texts by word shingles, without comparing all pairs of a group.

1. Texts with the same shingle set form a class; from here on a class counts once.
2. SetSketch registers (truncated minima on an exponential scale) are cut into bands. Classes that share a band are put
   into one family, by links to one of them only. A true link lies inside a family.
3. Families are dealt into blocks of bounded size. A block estimates similarities jointly from two classes' registers by
   likelihood, and confirms a link on the full sets. It skips pairs that are connected already.
4. Families of several blocks are dealt twice. What is then outside a family's largest component is compared with all of
   the family, so that no link between components is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.llm.components import connected_components
from cohortlab.llm.storage import stored
from cohortlab.llm.words import Words, chunks, mix, seeded, shingles_of, words_of
from cohortlab.operators.joins import bounded_broadcast

#: Registers grow by one as minima shrink by this factor; RATE keeps the smallest sets above register 0.
REGISTER_BASE, RATE, TOP = 1.001, 20.0, (1 << 16) - 1
BAND_ROWS = 6
#: The share of links at the threshold that the bands may miss.
MISSED = 1e-4
#: Classes and shingles of a block.
BLOCK_CLASSES, BLOCK_SHINGLES = 512, 1 << 21
#: Standard deviations that an estimate may lie below the threshold before its pair is left out.
MARGIN = 6.0


def band_count(percent: int) -> int:
    return int(np.ceil(np.log(MISSED) / np.log1p(-((percent / 100) ** BAND_ROWS))))


def registers_of(sets: Words, count: int) -> np.ndarray:
    """SetSketch registers of each set, a row per set; the registers of a union are the larger ones of its parts."""
    least = np.full((len(sets.bounds) - 1, count), np.uint64(TOP) << np.uint64(48), np.uint64)
    full = np.diff(sets.bounds) > 0
    if full.any():
        starts = sets.bounds[:-1][full]
        for i, (shift, factor) in enumerate(zip(seeded(count, 21), seeded(count, 22))):
            least[full, i] = np.minimum.reduceat((sets.hashes ^ shift) * factor, starts)
    minima = -np.log1p(-(least.astype(np.float64) + 1) / 2.0**64 * (1 - 2.0**-52)) / RATE
    return np.clip(np.floor(1 - np.log(minima) / np.log(REGISTER_BASE)), 0, TOP).astype(np.uint16)


def band_keys(registers: np.ndarray) -> np.ndarray:
    """One 64-bit key per band of each set."""
    bands = registers.reshape(len(registers), -1, BAND_ROWS).astype(np.uint64)
    keys = np.broadcast_to(seeded(bands.shape[1], 31), bands.shape[:2])
    for row in range(BAND_ROWS):
        keys = mix(keys ^ bands[:, :, row])
    return keys


def estimated_similarity(one: np.ndarray, size: int, others: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Jaccard similarities that make the counts of equal, smaller and larger registers likeliest, given the set sizes.

    The likelihood is that of register bases near 1, whose maximum is the root of a quadratic equation.
    """
    equal, larger = (others == one).sum(1), (others < one).sum(1)
    smaller = len(one) - equal - larger
    u = size / (size + sizes)
    v = 1 - u
    b = equal * (u * u + v * v) + larger * v * v + smaller * u * u
    a, c = u * v * len(one), equal * u * v
    return (b - np.sqrt(np.maximum(b * b - 4 * a * c, 0))) / (2 * a)


def set_ids(sets: Words, ids: np.ndarray) -> np.ndarray:
    """A number for each shingle set; an empty set gets one from its text's id, so that it equals no other."""
    sizes = np.diff(sets.bounds)
    found = mix(ids.view(np.uint64) ^ np.uint64(0xA5A5A5A5A5A5A5A5))
    full = sizes > 0
    if full.any():
        found[full] = mix(np.add.reduceat(mix(sets.hashes + np.uint64(7)), sets.bounds[:-1][full]) + sizes[full].astype(np.uint64))
    return found.view(np.int64)


def signatures(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """(doc_id, n_shingles, set_id, bands) per row."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in chunks(batch.column(1)):
                sets = shingles_of(words_of(texts, fold_case=True), size)
                ids = batch.column(0).slice(first, len(texts))
                sizes, count = np.diff(sets.bounds), band_count(percent)
                keys = band_keys(registers_of(sets, count * BAND_ROWS))[sizes > 0]
                ends = np.concatenate([[0], np.cumsum(np.where(sizes > 0, count, 0))]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        ids,
                        pa.array(sizes),
                        pa.array(set_ids(sets, ids.fill_null(0).to_numpy())),
                        pa.ListArray.from_arrays(ends, pa.array(keys.ravel().view(np.int64))),
                    ],
                    ["doc_id", "n_shingles", "set_id", "bands"],
                )

    return docs.mapInArrow(sign, "doc_id long, n_shingles long, set_id long, bands array<long>")


class Block:
    """Shingle sets of some classes, ready to be compared one with many."""

    def __init__(self, batches: Iterator[pa.RecordBatch], size: int, percent: int) -> None:
        wanted, parts, others = [], [], []
        for batch in batches:
            for first, texts in chunks(batch.column("text")):
                sets = shingles_of(words_of(texts, fold_case=True), size)
                ids = batch.column("set_id").slice(first, len(texts)).to_numpy()
                for i in np.flatnonzero(set_ids(sets, np.zeros(len(ids), np.int64)) == ids):  # else an id's other text
                    parts.append(sets.hashes[sets.bounds[i] : sets.bounds[i + 1]])
                    wanted.append(int(ids[i]))
                    others.append([batch.column(name)[first + int(i)].as_py() for name in batch.schema.names[4:]])
        once = sorted({(i, *map(int, more)): at for at, (i, more) in enumerate(zip(wanted, others))}.items())
        self.ids = np.array([key[0] for key, _ in once], np.int64)
        self.more = np.array([key[1:] for key, _ in once], np.int64)
        parts = [parts[at] for _, at in once]
        self.sizes = np.array([*map(len, parts)], np.int64)
        self.bounds = np.concatenate([[0], np.cumsum(self.sizes)])
        hashes = np.concatenate([np.zeros(0, np.uint64), *parts])
        distinct, self.shingles = np.unique(hashes, return_inverse=True)
        self.marked = np.zeros(len(distinct), bool)
        self.registers = registers_of(Words(hashes, self.bounds), band_count(percent) * BAND_ROWS)
        self.percent = percent
        least = percent / 100
        self.cutoff = least - MARGIN * np.sqrt(least * (1 - least) / self.registers.shape[1])

    def linked(self, one: int, others: np.ndarray) -> np.ndarray:
        """Those of the others whose full sets are similar enough to the set `one`."""
        n, sizes = int(self.sizes[one]), self.sizes[others]
        others = others[100 * np.minimum(n, sizes) >= self.percent * np.maximum(n, sizes)]
        near = estimated_similarity(self.registers[one], n, self.registers[others], self.sizes[others]) >= self.cutoff
        others = others[near]
        if not len(others):
            return others
        own = self.shingles[self.bounds[one] : self.bounds[one + 1]]
        self.marked[own] = True
        shared = np.array([np.count_nonzero(self.marked[self.shingles[self.bounds[i] : self.bounds[i + 1]]]) for i in others])
        self.marked[own] = False
        return others[100 * shared >= self.percent * (n + self.sizes[others] - shared)]


def edges_of(pairs: list[tuple[int, int]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([x[i] for x in pairs], pa.int64()) for i in (0, 1)], ["a", "b"])


def family_links(members: DataFrame, size: int, percent: int) -> DataFrame:
    """Links (a, b) from each class to the smallest one, b, that it is connected with in its block."""

    def search(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = Block(batches, size, percent)
        rest, found = np.arange(len(block.ids)), []  # in ascending order of ids
        while len(rest):
            first, reached, rest = rest[0], [rest[0]], rest[1:]
            while reached and len(rest):
                linked = block.linked(reached.pop(), rest)
                found += [(int(block.ids[i]), int(block.ids[first])) for i in linked]
                reached += linked.tolist()
                rest = rest[~np.isin(rest, linked)]
        yield edges_of(found)

    return members.groupBy("family", "block").applyInArrow(search, "a long, b long")


def outsider_links(members: DataFrame, components: DataFrame, size: int, percent: int) -> DataFrame | None:
    """Links between components: classes outside a family's largest component against all its other classes."""
    placed = members.join(components, members["set_id"] == components["node"], "left").select(
        "set_id", "text", "family", "blocks", F.coalesce("component", "set_id").alias("component")
    )
    placed = stored(placed, "placed")
    sizes = placed.groupBy("family", "component").count()
    largest = sizes.groupBy("family").agg(
        F.max_by("component", F.struct("count", "component")).alias("largest"), (F.sum("count") - F.max("count")).alias("outside")
    )
    open_ = placed.join(largest.filter("outside > 0"), "family").withColumn("turns", F.ceil(F.col("outside") / BLOCK_CLASSES))
    if open_.isEmpty():
        return None
    deal = lambda parts: F.pmod(F.xxhash64("set_id", F.lit(3)), F.col(parts))
    columns = ["family", "set_id", "text"]
    inner = open_.select(*columns, deal("blocks").alias("block"), F.explode(F.sequence(F.lit(0), F.col("turns") - 1)).alias("turn"), "component", F.lit(0).alias("outside"))
    outer = open_.filter("component != largest").select(
        *columns, F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), deal("turns").alias("turn"), "component", F.lit(1).alias("outside")
    )
    tasks = inner.unionByName(outer).select("family", "set_id", "text", F.struct("block", "turn").alias("block"), "component", "outside")

    def search(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = Block(batches, size, percent)
        component, outside = block.more.reshape(-1, 2).T
        found = {}
        for one in np.flatnonzero(outside):
            for i in block.linked(one, np.flatnonzero((outside == 0) & (component != component[one]))):
                found[int(component[one]), int(component[i])] = (int(block.ids[one]), int(block.ids[i]))
        yield edges_of([*found.values()])

    return tasks.groupBy("family", "block").applyInArrow(search, "a long, b long")


def star_components(links: DataFrame) -> DataFrame:
    """(node, component) of links that lead to each component's smallest class already."""
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )


def near_copies(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", size: int = 5, percent: int = 80
) -> DataFrame:
    """Group documents whose sets of `size`-word shingles have a Jaccard similarity of at least `percent` per cent.

    One row per input row: doc_id, n_shingles, component_id (the smallest id reachable by links), kept (doc_id =
    component_id) and set_id (equal for equal sets). Letters A-Z count as a-z. A text of fewer words has its whole sequence
    as its only shingle; a null text or one without words has none and is linked with nothing. Rows that repeat an id are
    compared by their own texts. Null ids are larger than any other. An empty table gives an empty result. Other columns
    are not read.
    """
    source = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    signed = stored(signatures(source, size, percent), "signatures")
    classes = signed.groupBy("set_id").agg(
        F.min("doc_id").alias("least"), F.first("n_shingles").alias("n_shingles"), F.first("bands").alias("bands")
    )
    classes = stored(classes, "classes")
    keys = classes.select("set_id", F.explode("bands").alias("band"))
    shared = keys.groupBy("band").agg(F.min("set_id").alias("b"), F.count("*").alias("classes")).filter("classes > 1")
    families = connected_components(keys.join(shared, "band").select(F.col("set_id").alias("a"), "b"))

    members = classes.join(families, classes["set_id"] == families["node"]).select(
        "set_id", "least", "n_shingles", F.col("component").alias("family")
    )
    members = stored(members, "families")
    blocks = members.groupBy("family").agg(
        F.ceil(F.greatest(F.count("*") / BLOCK_CLASSES, F.sum("n_shingles") / BLOCK_SHINGLES)).alias("blocks")
    )
    members = stored(members.join(blocks, "family").select("least", "family", "set_id", "blocks"), "members")
    texts = source.join(bounded_broadcast(members), F.col("doc_id").eqNullSafe(F.col("least"))).select("family", "set_id", "text", "blocks")
    texts = stored(texts, "texts")
    deals = F.when(F.col("blocks") > 1, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))
    dealt = texts.withColumn("deal", F.explode(deals)).select(
        "family", "set_id", "text", F.struct("deal", F.pmod(F.xxhash64("set_id", "deal"), "blocks").alias("part")).alias("block")
    )
    links = stored(family_links(dealt, size, percent), "links")
    split = members.filter("blocks > 1").select("set_id")
    if split.isEmpty():
        components = star_components(links)
    else:  # several blocks have parts of the same components
        inside = links.join(split, links["a"] == split["set_id"], "left_semi")
        components = connected_components(inside)
        more = outsider_links(texts.filter("blocks > 1"), components, size, percent)
        if more is not None:
            components = connected_components(inside.unionByName(more))
        components = components.unionByName(star_components(links.join(split, links["a"] == split["set_id"], "left_anti")))

    grouped = classes.join(components, classes["set_id"] == components["node"])
    least = grouped.groupBy("component").agg(F.min("least").alias("component_id"))
    linked = components.join(least, "component").select(F.col("node").alias("set_id"), "component_id")
    named = classes.join(linked, "set_id", "left").select("set_id", F.coalesce("component_id", "least").alias("component_id"))
    return signed.select("doc_id", "n_shingles", "set_id").join(named, "set_id").select(
        "doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"), "set_id"
    )
