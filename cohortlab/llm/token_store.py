"""Token ids of a corpus in binary shards with constant-time access by document key.

Documents are sorted by key and cut into shards. A shard file holds

    ids       unsigned 16-bit (32-bit for larger vocabularies), little-endian, document after document
    index     numpy arrays: a minimal perfect hash of the keys, and for each of its values a fingerprint of the key,
              the first document with that key and their number; then the first id of every document
    trailer   the index's length in bytes and the bytes per id, both as unsigned 64-bit numbers

The hash has levels of bits. A key sets the bit it hashes to; keys that meet go on to the next level. A key's value is
the number of bits set before its own, so n keys have the values 0 to n - 1.
"""

from __future__ import annotations

import io
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.llm.storage import shuffle_partitions
from cohortlab.llm.word_tokens import tokenizer_path, word_tokenizer
from cohortlab.llm.words import BASE, chunks, mix
from cohortlab.sources.tables import write_snapshot

#: Stands for a null key.
NO_KEY = -(1 << 63)
READ_BYTES = 8 << 20
MANIFEST_SCHEMA = "shard int, first_key long, last_key long, documents long, tokens long"
FOUND_SCHEMA = "doc_id long, shard int, start long, n_tokens long, ids binary"


def places_of(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    return (mix(keys.view(np.uint64) + np.uint64((level + 1) * BASE % (1 << 64))) % np.uint64(size)).astype(np.int64)


class PerfectHash:
    """Distinct keys to the numbers from 0 to their count; other keys to any of them or -1."""

    def __init__(self, sizes: np.ndarray, bits: np.ndarray) -> None:
        self.sizes, self.bits = sizes, bits
        self.starts = np.concatenate([[0], np.cumsum(sizes)])
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(bits), dtype=np.int64)])

    @classmethod
    def of(cls, keys: np.ndarray) -> PerfectHash:
        sizes, levels = [], []
        while len(keys):
            size = -(-2 * len(keys) // 64) * 64
            places = places_of(keys, len(sizes), size)
            alone = np.bincount(places, minlength=size) == 1
            sizes.append(size)
            levels.append(np.packbits(alone, bitorder="little").view("<u8"))
            keys = keys[~alone[places]]
        return cls(np.array(sizes, np.int64), np.concatenate([np.zeros(0, np.uint64), *levels]))

    def values(self, keys: np.ndarray) -> np.ndarray:
        found = np.full(len(keys), -1)
        for level, size in enumerate(self.sizes):
            open_ = np.flatnonzero(found < 0)
            place = self.starts[level] + places_of(keys[open_], level, int(size))
            word, bit = self.bits[place >> 6], (place & 63).astype(np.uint64)
            hit = (word >> bit) & np.uint64(1) == 1
            rank = self.before[place >> 6] + np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1)))
            found[open_[hit]] = rank[hit]
        return found


def fingerprints(keys: np.ndarray) -> np.ndarray:
    return (mix(~keys.view(np.uint64)) >> np.uint64(32)).astype(np.uint32)


def index_of(keys: np.ndarray, starts: np.ndarray) -> bytes:
    """The index of a shard with documents sorted by key; starts has the first id of each, and the end."""
    distinct, first, number = np.unique(keys, return_index=True, return_counts=True)
    hashed = PerfectHash.of(distinct)
    order = np.argsort(hashed.values(distinct))
    out = io.BytesIO()
    np.savez(
        out,
        sizes=hashed.sizes,
        bits=hashed.bits,
        fingerprint=fingerprints(distinct[order]),
        first=first[order],
        number=number[order],
        starts=starts,
    )
    return out.getvalue()


def write_tokens(
    docs: DataFrame,
    folder: str,
    id_column: str = "doc_id",
    text_column: str = "text",
    end_id: int = 1,
    path: str | None = None,
) -> DataFrame:
    """Encode all texts, add the end id to each and write them in ascending key order. Returns the manifest, a row per shard.

    A null or empty text is the end id alone. Documents with the same key follow each other; null keys come first. A task
    that runs again replaces its shard by an equal one.
    """
    path = tokenizer_path(path)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId()
        store, root = fs.FileSystem.from_uri(folder)
        keys, sizes, out = [], [np.zeros(1, np.int64)], None
        draft = f"{root}/.draft-{shard}-{uuid.uuid4().hex}"
        for batch in batches:
            for first, texts in chunks(batch.column(1)):
                tokenizer = word_tokenizer(path)
                width = 2 if len(tokenizer.ends) <= 1 << 16 else 4
                tokens = tokenizer.encode(texts)
                ids = np.insert(tokens.hashes, tokens.bounds[1:], end_id).astype(f"<u{width}")
                if out is None:
                    store.create_dir(root)
                    out = store.open_output_stream(draft)
                out.write(ids.tobytes())
                keys.append(batch.column(0).slice(first, len(texts)).to_numpy())
                sizes.append(np.diff(tokens.bounds) + 1)
        if out is not None:
            keys, starts = np.concatenate(keys), np.cumsum(np.concatenate(sizes))
            index = index_of(keys, starts)
            out.write(index + np.array([len(index), width], "<u8").tobytes())
            out.close()
            store.move(draft, shard_file(root, shard))
            row = {"shard": shard, "first_key": keys[0], "last_key": keys[-1], "documents": len(keys), "tokens": starts[-1]}
            yield pa.RecordBatch.from_pylist([{k: int(v) for k, v in row.items()}], pa.schema([("shard", pa.int32()), *[(k, pa.int64()) for k in [*row][1:]]]))

    ordered = (
        docs.select(F.coalesce(F.col(id_column).cast("long"), F.lit(NO_KEY)).alias("key"), F.col(text_column).cast("string").alias("text"))
        .repartitionByRange(shuffle_partitions(docs.sparkSession), "key")
        .sortWithinPartitions("key")
    )
    return write_snapshot(ordered.mapInArrow(write, MANIFEST_SCHEMA), f"{folder}/manifest")


def shard_file(root: str, shard: int) -> str:
    return f"{root}/ids-{shard:06d}.bin"


class Shard:
    """An open shard file."""

    def __init__(self, folder: str, shard: int) -> None:
        store, root = fs.FileSystem.from_uri(folder)
        self.file = store.open_input_file(shard_file(root, shard))
        size = self.file.size()
        length, self.width = np.frombuffer(self.file.read_at(16, size - 16), "<u8").tolist()
        self.index = dict(np.load(io.BytesIO(self.file.read_at(length, size - 16 - length))))
        self.hash = PerfectHash(self.index["sizes"], self.index["bits"])

    def documents(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The numbers in the shard of all documents with these keys, and their keys; unknown keys have none."""
        value = self.hash.values(keys)
        known = (value >= 0) & (self.index["fingerprint"][value] == fingerprints(keys))
        value, keys = value[known], keys[known]
        number = self.index["number"][value]
        ends = np.cumsum(number)
        within = np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - number, number)
        return np.repeat(self.index["first"][value], number) + within, np.repeat(keys, number)

    def ids(self, start: int, stop: int) -> np.ndarray:
        return np.frombuffer(self.file.read_at((stop - start) * self.width, start * self.width), f"<u{self.width}")


def read_tokens(keys: DataFrame, manifest: DataFrame, folder: str, id_column: str = "doc_id") -> DataFrame:
    """Look up documents by key: doc_id, shard, start (in the shard), n_tokens, ids (little-endian unsigned 32-bit).

    Each distinct key gives a row for every stored document that has it, and none if there is none. Keys are dealt to the
    tasks by shard; the driver holds the manifest, a few numbers per shard.
    """
    shards = sorted(manifest.select("first_key", "last_key", "shard").collect())
    firsts, lasts, names = np.array(shards, np.int64).reshape(-1, 3).T

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key = batch.column(0).to_numpy()
            at = np.searchsorted(firsts, key, "right") - 1
            inside = (at >= 0) & (key <= lasts[at]) if len(firsts) else np.zeros(len(key), bool)
            yield pa.RecordBatch.from_arrays([pa.array(key[inside]), pa.array(names[at[inside]], pa.int32())], ["key", "shard"])

    def look_up(shard: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = shard[0].as_py()
        source = Shard(folder, number)
        starts = source.index["starts"]
        for batch in batches:
            rows, found = source.documents(batch.column("key").to_numpy())
            order = np.argsort(rows)
            rows, found = rows[order], found[order]
            begin, end = starts[rows], starts[rows + 1]
            at = 0
            while at < len(rows):  # neighbours are read together
                stop = max(at + 1, int(np.searchsorted(end, begin[at] + READ_BYTES // source.width, "right")))
                block = source.ids(int(begin[at]), int(end[stop - 1])).astype("<u4")
                spans = zip((begin[at:stop] - begin[at]).tolist(), (end[at:stop] - begin[at]).tolist())
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(found[at:stop], mask=found[at:stop] == NO_KEY),
                        pa.array(np.full(stop - at, number, np.int32)),
                        pa.array(begin[at:stop]),
                        pa.array(end[at:stop] - begin[at:stop]),
                        pa.array([block[a:b].tobytes() for a, b in spans], pa.binary()),
                    ],
                    ["doc_id", "shard", "start", "n_tokens", "ids"],
                )
                at = stop

    wanted = keys.select(F.coalesce(F.col(id_column).cast("long"), F.lit(NO_KEY)).alias("key")).distinct()
    return wanted.mapInArrow(locate, "key long, shard int").groupBy("shard").applyInArrow(look_up, FOUND_SCHEMA)


def with_corpus_start(found: DataFrame, manifest: DataFrame) -> DataFrame:
    """Count `start` from the first id of the whole corpus."""
    total, before = 0, {}
    for shard, tokens in sorted(manifest.select("shard", "tokens").collect()):
        before[shard], total = total, total + tokens
    offsets = found.sparkSession.createDataFrame([*before.items()], "shard int, earlier long")
    return found.join(F.broadcast(offsets), "shard").withColumn("start", F.col("start") + F.col("earlier")).drop("shard", "earlier")

