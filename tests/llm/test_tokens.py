"""Packing, counting, encoding and storing tokens, against the tokenizer libraries on every row of small tables."""

from __future__ import annotations

import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from cohortlab.llm import byte_bpe, packing, token_counts, token_store
from cohortlab.llm.storage import new_folder
from cohortlab.llm.word_tokens import tokenizer_path

SCHEMA = "doc_id long, text string, piece string, hash string, row int, key int"
#: Made-up texts: null, empty, blank, special strings, contractions, odd white space, letters that change with case.
TEXTS = [
    None, "", "  \n ", "plain words, and more.", "<|endoftext|> <|ENDOFTEXT|>x.", "İstanbul ΣΑΣ. é,́ x",
    "it's.'s don't.,x", "a\x1cb\x85c d 123,45", "漢字,漢 😀.a ﬁ", "x" * 3000, "word " * 9000,
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, "p", "h", 1, 2) for i, text in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[3], (None, "no id", "p", "h", 1, 2)], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def ids():
    library = Tokenizer.from_file(tokenizer_path())
    return lambda text: library.encode(text or "", add_special_tokens=False).ids


def crc(ids) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_token_counts(docs, ids):
    found = Counter(map(tuple, token_counts.count_tokens(docs).collect()))
    wanted = Counter()
    for row in docs.collect():
        n = len(ids(row.text))
        wanted[row.doc_id, len((row.text or "").encode()), n, n > 2048] += 1
    assert found == wanted


def test_rare_pre_tokens_are_joined(docs, ids, monkeypatch):
    monkeypatch.setattr(token_counts, "FREQUENT", 0)
    found = {row.doc_id: row.n_tokens for row in token_counts.count_tokens(docs).collect()}
    assert found == {row.doc_id: len(ids(row.text)) for row in docs.collect()}


def test_packing_places_every_piece_once_without_gaps(docs, ids):
    rows = packing.pack(docs, capacity=64).collect()
    wanted = Counter()
    for row in docs.collect():
        all_ids = [*ids(row.text), 0]
        for piece, start in enumerate(range(0, len(all_ids), 64)):
            part = all_ids[start : start + 64]
            wanted[row.doc_id, piece, start, len(part), crc(part)] += 1
    assert Counter(tuple(row)[:5] for row in rows) == wanted
    sequences = defaultdict(list)
    for row in rows:
        sequences[row.sequence_id].append((row.offset, row.length))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 64
    assert len(sequences) <= -(-sum(row.length for row in rows) // 64) + 1


def test_two_pieces_replace_the_smallest():
    counts = np.bincount([60, 30, 25, 14, 11], minlength=101)
    assert packing.best_two_fit(counts)[0] == (1, {60: 1, 25: 1, 14: 1})


@pytest.mark.parametrize("seed", range(4))
def test_plan_uses_every_piece_and_fits(seed):
    counts = np.bincount(np.random.default_rng(seed).geometric(0.03, 5000).clip(1, 128), minlength=129)
    plan, used = packing.best_two_fit(counts), Counter()
    for times, made in plan:
        assert sum(length * n for length, n in made.items()) <= 128
        used.update({length: times * n for length, n in made.items()})
    assert used == {length: n for length, n in enumerate(counts.tolist()) if n}
    assert sum(times for times, _ in plan) <= np.ceil((counts * np.arange(129)).sum() / 128) * 1.01 + 1


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert packing.pack(empty).count() == 0
    assert token_counts.count_tokens(empty).count() == 0
    assert byte_bpe.decode_ids(byte_bpe.encode_texts(empty)).count() == 0
    folder = new_folder(spark, "tokens")
    assert token_store.read_tokens(empty, token_store.write_tokens(empty, folder), folder).count() == 0


def test_tree_encoding_equals_the_library(monkeypatch):
    monkeypatch.setattr(byte_bpe, "LEAF_CHARS", 7)
    monkeypatch.setattr(byte_bpe, "LEAF_IDS", 3)
    encoder = byte_bpe.byte_bpe(byte_bpe.ranks_path())
    for text in [*TEXTS[:9], "  two  spaces \n\n and  's 'll  ends  ", "x" * 90, " " * 50, "ab  \t\n cd" * 9]:
        ids = encoder.encode(text or "")
        assert ids.tolist() == encoder.library.encode_ordinary(text or "")
        assert encoder.decode(ids) == (text or "").encode()


def test_encoded_column_round_trip(docs):
    rows = byte_bpe.decode_ids(byte_bpe.encode_texts(docs)).collect()
    assert Counter((row.doc_id, bytes(row.decoded)) for row in rows) == Counter((row.doc_id, (row.text or "").encode()) for row in docs.collect())


def test_perfect_hash_is_minimal():
    keys = np.random.default_rng(1).integers(-(1 << 62), 1 << 62, 5000)
    assert sorted(token_store.PerfectHash.of(keys).values(keys)) == [*range(5000)]


def test_stored_tokens_are_found_by_key(spark, docs, ids):
    folder = new_folder(spark, "tokens")
    manifest = token_store.write_tokens(docs, folder)
    rows = token_store.with_corpus_start(token_store.read_tokens(docs, manifest, folder), manifest).collect()
    stored = sorted(docs.collect(), key=lambda row: (row.doc_id is not None, row.doc_id))
    start = 0
    for row, found in zip(stored, sorted(rows, key=lambda row: row.start), strict=True):
        wanted = [*ids(row.text), 1]
        assert (found.doc_id, found.start, found.n_tokens) == (row.doc_id, start, len(wanted))
        assert np.frombuffer(found.ids, "<u4").tolist() == wanted
        start += len(wanted)
    unknown = spark.createDataFrame([(5000,), (-7,)], "doc_id long")
    assert token_store.read_tokens(unknown, manifest, folder).count() == 0


def test_tokenizer_folder_is_named():
    assert os.path.exists(byte_bpe.ranks_path())
