"""Words of whole text columns as 64-bit hashes, computed on Arrow buffers without Python strings.

A word is a run of bytes other than space and the control characters tab to carriage return. Hashes are polynomials
modulo 2**64 over random byte values, so every prefix sum gives the hash of any run in constant time; different
words or runs share a hash with a probability of about 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text bytes handled at once; a longer single text is handled alone.
CHUNK_BYTES = 2 << 20
BASE = 0x9E3779B97F4A7C15
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
LETTER = np.zeros(256, bool)
LETTER[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)]] = True
STOP = np.zeros(256, bool)
STOP[[ord("."), ord(",")]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def seeded(count: int, seed: int) -> np.ndarray:
    """Reproducible odd 64-bit numbers."""
    return mix(np.arange(1, count + 1, dtype=np.uint64) * np.uint64(BASE) + np.uint64(seed)) | np.uint64(1)


def _byte_values(fold_case: bool) -> np.ndarray:
    values = seeded(256, 11)
    if fold_case:
        values[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]
    values[SPACE] = 0
    return values


BYTE_VALUES = {fold: _byte_values(fold) for fold in (False, True)}


class Powers:
    """Powers of an odd base and of its inverse modulo 2**64, grown on demand."""

    def __init__(self, base: int) -> None:
        self.bases = base, pow(base, -1, 1 << 64)
        self.tables = [np.ones(1, np.uint64)] * 2

    def upto(self, count: int) -> list[np.ndarray]:
        if len(self.tables[0]) < count:
            self.tables = []
            for base in self.bases:
                factors = np.full(max(count, 1 << 16), base, np.uint64)
                factors[0] = 1
                self.tables.append(np.multiply.accumulate(factors))
        return self.tables


BYTE_POWERS, WORD_POWERS = Powers(BASE), Powers(0xD6E8FEB86659FD93)


@dataclass
class Words:
    """hashes: one per word, texts in order; bounds: text i has the words bounds[i] to bounds[i + 1].

    data and starts, where present, are the texts' bytes and each word's first byte in them.
    """

    hashes: np.ndarray
    bounds: np.ndarray
    data: np.ndarray | None = None
    starts: np.ndarray | None = None

    def word(self, i: int) -> bytes:
        stop = self.starts[i + 1] if i + 1 < len(self.starts) else len(self.data)
        return self.data[self.starts[i] : stop].tobytes().rstrip(b" \t\n\v\f\r")

    def texts(self) -> np.ndarray:
        """The text number of each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def chunks(column: pa.Array) -> Iterator[tuple[int, pa.Array]]:
    """Slices of a text column, nulls as empty texts, of about CHUNK_BYTES each, with their first row."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    ends = np.cumsum(pc.binary_length(column).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(column):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + CHUNK_BYTES, "right")))
        yield start, column.slice(start, stop - start)
        start = stop


def words_of(column: pa.Array, fold_case: bool = False, split_stops: bool = False) -> Words:
    """Word hashes of a chunk's texts; fold_case takes A-Z as a-z, split_stops parts "end." into "end" and "."."""
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    if not len(data):
        return Words(np.zeros(0, np.uint64), np.zeros(len(column) + 1, np.int64))
    inside = ~SPACE[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    if split_stops:
        begins[1:] |= STOP[data[1:]] & LETTER[data[:-1]]
    firsts = offsets[:-1][offsets[:-1] < len(data)]
    begins[firsts] = inside[firsts]
    starts = np.flatnonzero(begins)
    bounds = np.searchsorted(starts, offsets)
    if not len(starts):
        return Words(np.zeros(0, np.uint64), bounds)
    powers, inverse = BYTE_POWERS.upto(len(data) + 1)
    sums = np.add.reduceat(BYTE_VALUES[fold_case][data] * powers[: len(data)], starts)
    return Words(mix(sums * inverse[starts]), bounds, data, starts)


def runs_of(words: Words, size: int) -> Words:
    """Rabin-Karp hashes of every run of so many words within one text; shorter texts have none."""
    counts = np.maximum(np.diff(words.bounds) - size + 1, 0)
    bounds = np.concatenate([[0], np.cumsum(counts)])
    powers, inverse = WORD_POWERS.upto(len(words.hashes) + 1)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words.hashes * powers[: len(words.hashes)])])
    starts = np.arange(bounds[-1]) + np.repeat(words.bounds[:-1] - bounds[:-1], counts)
    return Words(mix((sums[starts + size] - sums[starts]) * inverse[starts]), bounds)


def counted_by_text(hashes: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct hashes of each text in order, their texts, and how often each occurs there."""
    order = np.lexsort((hashes, owners))
    hashes, owners = hashes[order], owners[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owners[1:] != owners[:-1])
    at = np.flatnonzero(new)
    return hashes[at], owners[at], np.diff(at, append=len(hashes))


def shingles_of(words: Words, size: int) -> Words:
    """Each text's distinct runs of so many words, sorted by hash; a shorter text's whole sequence is its only one."""
    runs, lengths = runs_of(words, size), np.diff(words.bounds)
    hashes, owners = runs.hashes, runs.texts()
    for length in range(1, size):
        short = np.flatnonzero(lengths == length)
        if len(short):
            starts, sums = words.bounds[:-1][short], np.zeros(len(short), np.uint64)
            for i in range(length):
                sums += words.hashes[starts + i] * WORD_POWERS.upto(size + 1)[0][i]
            hashes, owners = np.concatenate([hashes, mix(sums + np.uint64(length))]), np.concatenate([owners, short])
    hashes, owners, _ = counted_by_text(hashes, owners)
    counts = np.bincount(owners, minlength=len(lengths))
    return Words(hashes, np.concatenate([[0], np.cumsum(counts)]))
