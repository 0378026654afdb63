"""Packing of tokenised documents into training sequences of bounded length.

Document lengths are whole numbers up to the sequence length, so the plan is made on their histogram, which has a bounded
size whatever the number of documents; documents then take their places by their rank among those of equal length.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.llm.storage import stored
from cohortlab.llm.word_tokens import tokenizer_path, word_tokenizer
from cohortlab.llm.words import chunks

PIECE_SCHEMA = (
    "doc_id long, piece int, start long, length long, ids_crc32 long, task long, nth long"
)
PACKED_SCHEMA = (
    "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
)


def token_pieces(docs: DataFrame, path: str, capacity: int, end_id: int) -> DataFrame:
    """Every document's ids and the end id, cut after each `capacity` ids; nth numbers a task's pieces of one length."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, np.int64)
        for batch in batches:
            for first, texts in chunks(batch.column(1)):
                tokens = word_tokenizer(path).encode(texts)
                ids = np.insert(tokens.hashes, tokens.bounds[1:], end_id).astype("<u4")
                bounds = tokens.bounds + np.arange(len(texts) + 1)
                sizes = np.diff(bounds)
                pieces = -(-sizes // capacity)
                owner = np.repeat(np.arange(len(texts)), pieces)
                piece = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                start = piece * capacity
                length = np.minimum(sizes[owner] - start, capacity)
                begin = bounds[owner] + start
                order = np.argsort(length, kind="stable")
                ordered = length[order]
                nth = np.empty(len(length), np.int64)
                nth[order] = np.arange(len(length)) - np.searchsorted(ordered, ordered) + seen[ordered]
                seen += np.bincount(length, minlength=capacity + 1)
                crc = [zlib.crc32(ids[a : a + n]) for a, n in zip(begin.tolist(), length.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(first, len(texts)).take(pa.array(owner)),
                        pa.array(piece, pa.int32()),
                        pa.array(start),
                        pa.array(length),
                        pa.array(crc, pa.int64()),
                        pa.array(np.full(len(length), task)),
                        pa.array(nth),
                    ],
                    ["doc_id", "piece", "start", "length", "ids_crc32", "task", "nth"],
                )

    return docs.mapInArrow(cut, PIECE_SCHEMA)


def best_two_fit(counts: np.ndarray) -> list[tuple[int, dict[int, int]]]:
    """Sequences for counts[n] pieces of each length n, up to len(counts) - 1: (how many sequences, {length: pieces}).

    A sequence is filled greedily by the longest piece that fits. Then two unpacked pieces take the place of its smallest
    one if they fit the gap left by it more tightly. As many equal sequences are made as the counts allow.
    """
    left, capacity = counts.astype(np.int64), len(counts) - 1
    left[0] = 0
    plan = []
    while left.any():
        free, gap, made = left.copy(), capacity, {}
        while len(fits := np.flatnonzero(free[: gap + 1])):
            length = int(fits[-1])
            taken = min(int(free[length]), gap // length)
            made[length] = taken
            free[length] -= taken
            gap -= taken * length
        smallest = min(made)
        room = gap + smallest
        if gap and len(made) + made[smallest] > 2 and len(fits := np.flatnonzero(free[:room])):
            # the longest partner of each candidate, which may be of its own length if two are left
            partner = fits[np.maximum(np.searchsorted(fits, room - fits, "right") - 1, 0)]
            ok = (fits + partner <= room) & ((fits != partner) | (free[fits] > 1))
            sums = np.where(ok, fits + partner, 0)
            best = int(np.argmax(sums))
            if sums[best] > smallest:
                made[smallest] -= 1
                for length in (int(fits[best]), int(partner[best])):
                    made[length] = made.get(length, 0) + 1
        made = {length: n for length, n in made.items() if n}
        times = min(int(left[length]) // n for length, n in made.items())
        for length, n in made.items():
            left[length] -= times * n
        plan.append((times, made))
    return plan


def places(plan: list[tuple[int, dict[int, int]]]) -> np.ndarray:
    """Rows (length, first rank, pieces per sequence, first sequence, first offset), by length and rank."""
    rows, used, sequence = [], {}, 0
    for times, made in plan:
        offset = 0
        for length, n in made.items():
            rank = used.get(length, 0)
            rows.append((length, rank, n, sequence, offset))
            used[length] = rank + n * times
            offset += n * length
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def pack(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    capacity: int = 2048,
    end_id: int = 0,
    path: str | None = None,
) -> DataFrame:
    """Pack all documents into few sequences of at most `capacity` tokens.

    One row per piece: doc_id, piece, start, length, ids_crc32, sequence_id, offset. A null or empty text is the end id
    alone. Rows that repeat an id are packed each on their own; null ids stay null. An empty table gives an empty result.
    Other columns are not read.
    """
    source = docs.select(F.col(id_column).cast("long"), F.col(text_column).cast("string"))
    pieces = stored(token_pieces(source, tokenizer_path(path), capacity, end_id), "pieces")
    counts = pieces.groupBy("task", "length").agg(F.count("*").alias("pieces"))
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    ranked = counts.select("task", "length", F.coalesce(F.sum("pieces").over(before), F.lit(0)).alias("earlier"))
    histogram = np.zeros(capacity + 1, np.int64)
    for length, n in counts.groupBy("length").agg(F.sum("pieces")).collect():  # a row per length at most
        histogram[length] = n
    table = places(best_two_fit(histogram))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = (table[:, 0] << 44) + table[:, 1]
        for batch in batches:
            length, rank = batch.column("length").to_numpy(), batch.column("rank").to_numpy()
            _, first, each, sequence, offset = table[np.searchsorted(keys, (length << 44) + rank, "right") - 1].T
            row, column = np.divmod(rank - first, np.maximum(each, 1))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], pa.array(sequence + row), pa.array(offset + column * length)],
                [*batch.schema.names[:5], "sequence_id", "offset"],
            )

    return (
        pieces.join(ranked, ["task", "length"])
        .select("doc_id", "piece", "start", "length", "ids_crc32", (F.col("earlier") + F.col("nth")).alias("rank"))
        .mapInArrow(place, PACKED_SCHEMA)
    )
