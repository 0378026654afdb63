"""Byte-level BPE encoding and decoding as a tree reduction over the parts of a text.

A text's halves are encoded on their own, down to short leaves. Two neighbours are joined by encoding a window around
their border again. The window grows on both sides to the next place where white space follows other text: no match of
the split pattern crosses such a place, so the tokens outside the window are those of the whole text.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
#: The split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space that follows other text, in any script.
BORDER = re.compile(r"(?<=\S)[ \n]")
LEAF_CHARS, LEAF_IDS = 512, 512


class ByteBpe:
    """Texts to ids and back under a file of byte sequences and their ranks."""

    def __init__(self, path: str) -> None:
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.library = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.sizes = np.zeros(max(ranks.values()) + 1, np.int64)
        self.sizes[list(ranks.values())] = list(map(len, ranks))

    def leaf(self, text: str) -> np.ndarray:
        return np.array(self.library.encode_ordinary(text), np.uint32)

    def encode(self, text: str) -> np.ndarray:
        if len(text) <= LEAF_CHARS:
            return self.leaf(text)
        middle = len(text) // 2
        return self.join(text, middle, self.encode(text[:middle]), self.encode(text[middle:]))

    def join(self, text: str, middle: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Ids of a text from those of its parts before and after `middle`."""
        reach, begin = 64, None
        while begin is None and reach < 2 * middle:
            floor = max(0, middle - reach)
            begin = max((m.start() for m in BORDER.finditer(text, floor, middle)), default=None)
            reach *= 2
        begin = begin or 0
        after = BORDER.search(text, middle + 1)
        end = after.start() if after else len(text)
        # how many ids of either part stand for the window's bytes: no more ids than bytes
        lost = len(text[begin:middle].encode())
        tail = np.searchsorted(np.cumsum(self.sizes[left[::-1][:lost]]), lost, "left") + 1 if lost else 0
        lost = len(text[middle:end].encode())
        head = np.searchsorted(np.cumsum(self.sizes[right[:lost]]), lost, "left") + 1 if lost else 0
        return np.concatenate([left[: len(left) - tail], self.leaf(text[begin:end]), right[head:]])

    def decode(self, ids: np.ndarray) -> bytes:
        if len(ids) <= LEAF_IDS:
            return self.library.decode_bytes(ids.tolist())
        return self.decode(ids[: len(ids) // 2]) + self.decode(ids[len(ids) // 2 :])


@lru_cache(maxsize=1)
def byte_bpe(path: str) -> ByteBpe:
    """One encoder per Python worker."""
    return ByteBpe(path)


def ranks_path(path: str | None = None) -> str:
    """The given rank file, or byte_bpe_multi_50k.tiktoken in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)


def encode_texts(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", path: str | None = None
) -> DataFrame:
    """Encode every text: doc_id, ids (array). Null texts count as empty and have no ids; each row is encoded as it is."""
    path = ranks_path(path)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 64):
                part = batch.slice(start, 64)
                ids = [byte_bpe(path).encode(text.as_py() or "") for text in part.column(1)]
                ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                lists = pa.ListArray.from_arrays(ends, pa.array(np.concatenate(ids).astype(np.int32)))
                yield pa.RecordBatch.from_arrays([part.column(0), lists], ["doc_id", "ids"])

    source = docs.select(F.col(id_column).cast("long"), F.col(text_column).cast("string"))
    return source.mapInArrow(encode, "doc_id long, ids array<int>")


def decode_ids(encoded: DataFrame, path: str | None = None) -> DataFrame:
    """Decode rows of doc_id and ids: doc_id, n_tokens, ids_sha256 (of little-endian unsigned 32-bit ids), decoded."""
    path = ranks_path(path)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 64):
                part = batch.slice(start, 64)
                ids = [x.values.to_numpy().astype("<u4") for x in part.column(1)]
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0),
                        pa.array(map(len, ids), pa.int64()),
                        pa.array([hashlib.sha256(x).hexdigest() for x in ids]),
                        pa.array([byte_bpe(path).decode(x) for x in ids], pa.binary()),
                    ],
                    ["doc_id", "n_tokens", "ids_sha256", "decoded"],
                )

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, n_tokens long, ids_sha256 string, decoded binary")
