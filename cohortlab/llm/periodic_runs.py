"""Periodic runs of words: stretches that repeat a sequence of words at least three times, with their exact borders.

Periods of up to five words are found by comparing each word with the one so many places on. Longer ones come from string
synchronising sets. On the scale of w = 4, 8, 16, ... words, a position is chosen if its window of w words, or the one w
places on, has the least hash of all windows between them. Equal surroundings are thus chosen alike, so that every run with a
period of 1.5 w to 3 w words holds two chosen positions one period apart, with the same 2 w words after them. Such pairs
propose periods, and each is extended to both sides as far as the words agree. Windows inside a run with a period of up to
w / 3 words are never chosen, or they would give pairs without end; that run is known from a smaller scale.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.llm.words import Words, chunks, mix, seeded, words_of

#: Periods that are compared word by word, and the smallest scale of the chosen positions.
SHORT_PERIODS, FIRST_SCALE = range(1, 6), 4
NONE = np.uint64(2**64 - 1)
SCHEMA = "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"


class Windows:
    """Hashes of all windows of 1, 2, 4, ... words, and how far two positions agree.

    Each length's hashes mix those of both halves, so that no regular sequence of words makes different windows collide.
    """

    def __init__(self, words: np.ndarray, longest: int) -> None:
        self.scales, self.hashes = longest.bit_length(), [words]

    def of(self, scale: int) -> np.ndarray:
        """Hashes of the windows of 2**scale words, by their first word."""
        while len(self.hashes) <= scale:
            half, last = 1 << len(self.hashes) - 1, self.hashes[-1]
            self.hashes.append(mix(mix(last[:-half]) * np.uint64(3) + last[half:]) if len(last) > half else last[:0])
        return self.hashes[scale]

    def agree(self, a: np.ndarray, b: np.ndarray, step: int) -> np.ndarray:
        """Number of equal words from positions a < b on (step 1), or before them (step -1)."""
        total = np.zeros(len(a), np.int64)
        for scale in reversed(range(self.scales)):
            hashes, width = self.of(scale), 1 << scale
            first = a + total if step > 0 else a - total - width
            inside = (first >= 0) & (first + (b - a) < len(hashes))
            at = np.where(inside, first, 0)
            if len(hashes):
                total += width * (inside & (hashes[at] == hashes[np.where(inside, first + (b - a), 0)]))
        return total


def short_runs(words: np.ndarray) -> np.ndarray:
    """(start, length, period) of runs with short periods, of three periods and FIRST_SCALE words at least."""
    found = []
    for period in SHORT_PERIODS:
        same = np.concatenate([[False], words[period:] == words[:-period], [False]])
        edges = np.flatnonzero(same[1:] != same[:-1]).reshape(-1, 2)
        lengths = edges[:, 1] - edges[:, 0] + period
        long = lengths >= max(3 * period, FIRST_SCALE)
        found.append(np.stack([edges[long, 0], lengths[long], np.full(long.sum(), period)], 1))
    return np.concatenate(found)


def chosen_positions(hashes: np.ndarray, width: int, runs: np.ndarray) -> np.ndarray:
    """The synchronising set of one scale. hashes: windows of `width` words; runs: those with periods up to width / 3."""
    edges = np.zeros(len(hashes) + 1, np.int64)
    inside = runs[(runs[:, 2] <= width // 3) & (runs[:, 1] >= width)]
    np.add.at(edges, inside[:, 0], 1)
    np.add.at(edges, inside[:, 0] + inside[:, 1] - width + 1, -1)
    hashes = np.where(np.cumsum(edges[:-1]) > 0, NONE, hashes)
    least, covered = hashes, 1
    while covered < width:
        least, covered = np.minimum(least[:-covered], least[covered:]), 2 * covered
    least = np.minimum(least[: len(hashes) - width], hashes[width:])
    here, there = hashes[: len(least)], hashes[width:]
    return np.flatnonzero((least != NONE) & ((here == least) | (there == least)))


def equal_pairs(positions: np.ndarray, contexts: np.ndarray, low: int, high: int) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of positions with equal contexts that lie low to high - 1 places apart."""
    order = np.lexsort((positions, contexts))
    positions, contexts = positions[order], contexts[order]
    pairs, step = [], 1
    while step < len(positions):
        near = (contexts[step:] == contexts[:-step]) & (positions[step:] - positions[:-step] < high)
        if not near.any():
            break
        near &= positions[step:] - positions[:-step] >= low
        pairs.append((positions[:-step][near], positions[step:][near]))
        step += 1
    return tuple(np.concatenate(side) for side in zip(*pairs)) if pairs else (positions[:0], positions[:0])


def with_least_period(runs: np.ndarray) -> np.ndarray:
    """Each stretch once, with the smallest of its periods, by start and period."""
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    new = np.ones(len(runs), bool)
    new[1:] = (runs[1:, :2] != runs[:-1, :2]).any(1)
    runs = runs[new]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def find_runs(words: np.ndarray, longest: int, min_words: int) -> np.ndarray:
    """(start, length, period) of every run of three periods or more and of `min_words` or more.

    words: hashes, those of several texts one after another if a word that occurs nowhere else parts them; longest: the
    number of words in the longest text.
    """
    windows, runs, scale = Windows(words, longest), short_runs(words), FIRST_SCALE.bit_length() - 1
    while max(3 * (3 << scale) // 2, min_words) <= longest:
        width = 1 << scale
        at = chosen_positions(windows.of(scale), width, runs)
        contexts = windows.of(scale + 1)
        at = at[at < len(contexts)]
        a, b = equal_pairs(at, contexts[at], 3 * width // 2, 3 * width)
        if len(a):
            before, after = windows.agree(a, b, -1), windows.agree(a, b, 1)
            found = np.stack([a - before, before + after + b - a, b - a], 1)
            runs = with_least_period(np.concatenate([runs, found[found[:, 1] >= 3 * found[:, 2]]]))
        scale += 1
    return with_least_period(runs[runs[:, 1] >= min_words])


def runs_of_texts(words: Words, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Runs of a chunk of texts, by the chunk's word numbers, and each one's text."""
    n_texts = len(words.bounds) - 1
    parted = np.insert(words.hashes, words.bounds[1:], seeded(n_texts, 97))
    runs = find_runs(parted, int(np.diff(words.bounds).max(initial=0)), min_words)
    texts = np.searchsorted(words.bounds[1:] + np.arange(1, n_texts + 1), runs[:, 0], "right")
    runs[:, 0] -= texts
    return runs, texts


def collapse_runs(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", min_words: int = 24
) -> DataFrame:
    """Find every periodic run of words and keep only the first period of each.

    One row per input row: doc_id, n_words, runs (start as a word number from 0, length and smallest period in words, by
    start and period) and collapsed (the words that no run contains after its first period, joined by one space). A run has
    at least three periods and `min_words` (4 or more) words, and no word next to it continues it. Null and empty texts have
    no words and no runs. Repeated rows and ids are treated each; null ids stay null. An empty table gives an empty result.
    Other columns are not read. A task holds a few numbers per word and power of two up to its longest text's length.
    """
    if min_words < FIRST_SCALE:
        raise ValueError(f"periodic runs need {FIRST_SCALE} words at least")

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in chunks(batch.column(1)):
                words = words_of(texts)
                runs, owners = runs_of_texts(words, min_words)
                edges = np.zeros(len(words.hashes) + 1, np.int64)
                np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
                np.add.at(edges, runs[:, 0] + runs[:, 1], -1)
                kept = np.cumsum(edges[:-1]) == 0
                pieces = [
                    b" ".join(w for w, keep in zip(text.as_py().encode().split(), kept[a:b].tolist()) if keep)
                    for text, a, b in zip(texts, words.bounds, words.bounds[1:])
                ]
                starts = runs[:, 0] - words.bounds[owners]
                found = pa.StructArray.from_arrays([pa.array(x) for x in (starts, runs[:, 1], runs[:, 2])], ["start", "length", "period"])
                bounds = pa.array(np.searchsorted(owners, np.arange(len(texts) + 1)), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(first, len(texts)),
                        pa.array(np.diff(words.bounds)),
                        pa.ListArray.from_arrays(bounds, found),
                        pa.array(pieces, pa.binary()).cast(pa.string()),
                    ],
                    ["doc_id", "n_words", "runs", "collapsed"],
                )

    return docs.select(F.col(id_column).cast("long"), F.col(text_column).cast("string")).mapInArrow(collapse, SCHEMA)
