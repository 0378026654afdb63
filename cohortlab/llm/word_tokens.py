"""Token ids of whole texts under a word-level BPE tokenizer file, each distinct word encoded once per worker.

The tokenizer drops white space, folds case and never joins a letter with the full stop or comma after it. Its ids for a
text are therefore the ids of the text's words in a row, which turns encoding into a lookup.
"""

from __future__ import annotations

import os
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from cohortlab.llm.words import Words, words_of

TOKENIZER_FILE = "word_bpe_49k.json"
#: Distinct words kept by a worker; beyond it the table starts afresh.
KEPT_WORDS = 1_500_000
GROUP = 256


def tokenizer_path(path: str | None = None) -> str:
    """The given tokenizer file, or word_bpe_49k.json in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def split_words(column: pa.Array) -> Words:
    """The parts of texts that are encoded one by one. Letter case counts where a text may hold a special string."""
    words = words_of(column, fold_case=True, split_stops=True)
    if words.data is not None and b"<|" in words.data.tobytes():
        words = words_of(column, split_stops=True)
        words.hashes = ~words.hashes
    return words


class WordTokenizer:
    """Ids of words, remembered by word hash."""

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.library = Tokenizer.from_file(path)
        vocabulary = self.library.get_vocab(with_added_tokens=True)
        self.ends = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.forget()

    def forget(self) -> None:
        self.keys, self.slots = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.ids, self.begins = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(order, counts, ids): the word numbers in the order of their ids, and the ids each has.

        Runs of letters go to the library many at a time and part again at their word ends.
        """
        plain = [i for i, word in enumerate(words) if word.isalpha()]
        rest = [i for i, word in enumerate(words) if not word.isalpha()]
        groups = [plain[i : i + GROUP] for i in range(0, len(plain), GROUP)]
        texts = [" ".join(map(words.__getitem__, group)) for group in groups]
        order, counts, ids = [], [], []
        for group, encoded in zip(groups, self.library.encode_batch_fast(texts, add_special_tokens=False)):
            found = np.array(encoded.ids, np.uint32)
            stops = np.flatnonzero(self.ends[found]) + 1
            if len(stops) == len(group):
                order.extend(group)
                counts.append(np.diff(stops, prepend=0))
                ids.append(found)
            else:
                rest.extend(group)
        single = [x.ids for x in self.library.encode_batch_fast([words[i] for i in rest], add_special_tokens=False)]
        counts.append(np.fromiter(map(len, single), np.int64, len(single)))
        ids.append(np.fromiter(chain.from_iterable(single), np.uint32))
        return np.array([*order, *rest], np.int64), np.concatenate(counts), np.concatenate(ids)

    def learn(self, hashes: np.ndarray, words: list[str]) -> None:
        """hashes: ascending, as the words."""
        order, counts, ids = self.encode_words(words)
        slots = np.empty(len(words), np.int64)
        slots[order] = np.arange(len(words)) + len(self.begins) - 1
        self.begins = np.concatenate([self.begins, self.begins[-1] + np.cumsum(counts)])
        self.ids = np.concatenate([self.ids, ids])
        places = np.searchsorted(self.keys, hashes)
        self.keys, self.slots = np.insert(self.keys, places, hashes), np.insert(self.slots, places, slots)

    def encode(self, column: pa.Array) -> Words:
        """Ids of each text of a chunk, in place of word hashes; no begin, end or padding ids."""
        words = split_words(column)
        if not len(words.hashes):
            return Words(np.zeros(0, np.uint32), words.bounds)
        distinct, first, which = np.unique(words.hashes, return_index=True, return_inverse=True)
        if len(self.keys) > KEPT_WORDS:
            self.forget()
        new = np.ones(len(distinct), bool)
        if len(self.keys):
            new = self.keys[np.minimum(np.searchsorted(self.keys, distinct), len(self.keys) - 1)] != distinct
        if new.any():
            self.learn(distinct[new], [words.word(i).decode() for i in first[new]])
        slots = self.slots[np.searchsorted(self.keys, distinct)][which]
        counts = self.begins[slots + 1] - self.begins[slots]
        ends = np.concatenate([[0], np.cumsum(counts)])
        ids = self.ids[np.repeat(self.begins[slots] - ends[:-1], counts) + np.arange(ends[-1])]
        return Words(ids, ends[words.bounds])


@lru_cache(maxsize=1)
def word_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer and word table per Python worker."""
    return WordTokenizer(path)
