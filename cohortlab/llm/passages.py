"""Removal of passages that an earlier document already has.

Every window of `size` words is hashed by Rabin-Karp. Tasks send each distinct window once with its smallest document, so
a passage shared by most documents reaches the counting task as often as there are blocks of texts, not documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortlab.llm.storage import shuffle_partitions
from cohortlab.llm.words import chunks, mix, runs_of, words_of

#: Windows and their documents, packed: a document is `least` plus its offset.
PACKED_SCHEMA = "bucket int, least long, windows binary, offsets binary"
#: Bytes of text for each part: an eighth of it is what a task counts at a time, whatever the size of the table.
PART_BYTES = 32 << 20
RESULT_SCHEMA = "doc_id long, n_words long, n_removed long, removed array<struct<first: long, last: long>>, kept string"


def planes(values: np.ndarray) -> bytes:
    """Small numbers byte by byte, all lowest bytes first, which compresses well."""
    return values.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes()


def from_planes(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view("<u8").ravel()


def by_key(keys: np.ndarray) -> Iterator[tuple[int, slice]]:
    """The runs of equal numbers in a sorted array."""
    cuts = np.flatnonzero(keys[1:] != keys[:-1]) + 1
    for start, stop in zip([0, *cuts.tolist()], [*cuts.tolist(), len(keys)]):
        if stop > start:
            yield int(keys[start]), slice(start, stop)


def later_uses(windows: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted windows with their documents, and which of them have a smaller document than the row's."""
    order = np.lexsort((docs, windows))
    windows, docs = windows[order], docs[order]
    new = np.ones(len(windows), bool)
    new[1:] = windows[1:] != windows[:-1]
    return windows, docs, docs > docs[np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))]


def packed(bucket: np.ndarray, windows: np.ndarray, docs: np.ndarray) -> pa.RecordBatch:
    """One row per bucket."""
    order = np.lexsort((docs, bucket))
    bucket, windows, docs = bucket[order], windows[order], docs[order]
    rows = [(key, int(docs[at.start]), windows[at].tobytes(), planes(docs[at] - docs[at.start])) for key, at in by_key(bucket)]
    return pa.RecordBatch.from_arrays(
        [pa.array([row[i] for row in rows], kind) for i, kind in enumerate((pa.int32(), pa.int64(), pa.binary(), pa.binary()))],
        ["bucket", "least", "windows", "offsets"],
    )


def unpacked(batches: Iterator[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray]:
    windows, docs = [], []
    for batch in batches:
        for least, data, offsets in zip(*(batch.column(name).to_pylist() for name in ("least", "windows", "offsets"))):
            windows.append(np.frombuffer(data, np.uint64))
            docs.append(from_planes(offsets).astype(np.int64) + least)
    return np.concatenate(windows), np.concatenate(docs)


def part_of(docs: np.ndarray, parts: int) -> np.ndarray:
    return (mix(docs.view(np.uint64)) % np.uint64(parts)).astype(np.int64)


def repeated_windows(docs: DataFrame, size: int, parts: int) -> DataFrame:
    """(doc_id, windows): each document's windows that a smaller document has too.

    There are eight times as many buckets of windows as `parts`, and an eighth as many parts of documents, since each
    bucket gives a row for every part.
    """
    buckets, parts = 8 * parts, -(-parts // 8)

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each window of a block of texts once, with its smallest document; the others are repeated, under bucket < 0."""
        for batch in batches:
            for first, texts in chunks(batch.column(1)):
                runs = runs_of(words_of(texts), size)
                ids = batch.column(0).slice(first, len(texts)).to_numpy()
                windows, owners, repeated = later_uses(runs.hashes, ids[runs.texts()])
                yield packed(-1 - part_of(owners[repeated], parts), windows[repeated], owners[repeated])
                new = ~repeated
                new[1:] &= windows[1:] != windows[:-1]
                yield packed((windows[new] % np.uint64(buckets)).astype(np.int64), windows[new], owners[new])

    def count(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """From windows by bucket to repeated windows by part of the documents."""
        if (bucket := key[0].as_py()) < 0:
            for batch in batches:
                yield batch.set_column(0, "bucket", pa.array(np.full(len(batch), -1 - bucket, np.int32)))
            return
        windows, owners, repeated = later_uses(*unpacked(batches))
        yield packed(part_of(owners[repeated], parts), windows[repeated], owners[repeated])

    def gather(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows, owners = unpacked(batches)
        order = np.argsort(owners, kind="stable")
        windows, owners = windows[order], owners[order]
        rows = [(doc, np.unique(windows[at]).tobytes()) for doc, at in by_key(owners)]
        yield pa.RecordBatch.from_arrays(
            [pa.array([row[0] for row in rows], pa.int64()), pa.array([row[1] for row in rows], pa.binary())], ["doc_id", "windows"]
        )

    found = docs.filter("doc_id is not null").mapInArrow(split, PACKED_SCHEMA).groupBy("bucket").applyInArrow(count, PACKED_SCHEMA)
    return found.groupBy("bucket").applyInArrow(gather, "doc_id long, windows binary")


def cut(text: str | None, repeated: bytes | None, size: int) -> tuple[int, list[tuple[int, int]], str]:
    """(words, removed intervals with both ends, kept words joined by a space) of one text."""
    words = (text or "").encode().split()
    if not repeated:
        return len(words), [], b" ".join(words).decode()
    known = np.frombuffer(repeated, np.uint64)
    runs = runs_of(words_of(next(chunks(pa.array([text], pa.string())))[1]), size).hashes
    starts = np.flatnonzero(np.isin(runs, known))
    change = np.bincount(starts, minlength=len(words) + 1) - np.bincount(starts + size, minlength=len(words) + 1)
    gone = np.cumsum(change)[:-1] > 0
    edges = np.flatnonzero(np.diff(gone, prepend=False, append=False))
    spans = [(int(a), int(b) - 1) for a, b in edges.reshape(-1, 2)]
    return len(words), spans, b" ".join(w for w, out in zip(words, gone.tolist()) if not out).decode()


def parts_for(docs: DataFrame) -> int:
    """A number of parts that grows with the texts, so that no group of windows does."""
    size = docs.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    return max(shuffle_partitions(docs.sparkSession), -(-size // PART_BYTES))


def remove_passages(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", size: int = 50, with_rows: bool = False
) -> DataFrame:
    """Remove every word covered by a window of `size` words that also starts in a document with a smaller id.

    One row per input row: doc_id, n_words, n_removed, removed (maximal intervals of word numbers, both ends included) and
    kept (the other words, joined by one space). Windows are judged on the input. A null text has no words. Rows that
    repeat an id count as one document and lose nothing to each other. Rows without an id are kept whole and take nothing
    from others. An empty table gives an empty result. Other columns are not read, unless `with_rows` asks for the input row
    as a further column `row`: texts are then shuffled no more often than without it.
    """
    row = F.struct(*docs.columns) if with_rows else F.struct(F.col(text_column).alias("text"))
    source = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    repeated = repeated_windows(source, size, parts_for(source))
    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), row.alias("row"))
    at = docs.columns.index(text_column) if with_rows else 0
    schema = StructType.fromDDL(RESULT_SCHEMA)
    if with_rows:
        schema = schema.add("row", rows.schema["row"].dataType)

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 256):
                part = batch.slice(start, 256)
                texts = pc.struct_field(part.column(1), at)
                done = [cut(text, known, size) for text, known in zip(texts.cast(pa.string()).to_pylist(), part.column(2).to_pylist())]
                spans = [[{"first": a, "last": b} for a, b in x[1]] for x in done]
                columns = [
                    part.column(0),
                    pa.array([x[0] for x in done], pa.int64()),
                    pa.array([sum(b - a + 1 for a, b in x[1]) for x in done], pa.int64()),
                    pa.array(spans, pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))),
                    pa.array([x[2] for x in done], pa.string()),
                    part.column(1),
                ]
                yield pa.RecordBatch.from_arrays(columns[: len(schema)], schema.names)

    return rows.join(repeated, "doc_id", "left").select("doc_id", "row", "windows").mapInArrow(finish, schema)
