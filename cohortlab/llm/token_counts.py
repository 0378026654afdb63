"""Token counts of whole texts, without making any text's ids.

A pre-token is a part of a text that no token crosses. Spark counts the distinct pre-tokens of the corpus, the tokenizer
sees each of them once, and a join with every document's pre-token frequencies gives the sums. The most frequent
pre-tokens, of a bounded number, are looked up in place, so that none of them gathers the rows of most documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.llm.storage import stored
from cohortlab.llm.word_tokens import split_words, tokenizer_path, word_tokenizer
from cohortlab.llm.words import chunks, counted_by_text, mix

#: Pre-tokens looked up in place: 12 bytes each on the driver and in every task.
FREQUENT = 1 << 18


def signed(hashes: np.ndarray) -> pa.Array:
    return pa.array(hashes.view(np.int64))


def pre_tokens(docs: DataFrame) -> DataFrame:
    """(hash, pre_token, uses): every distinct pre-token of the corpus and how often it occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in chunks(batch.column(1)):
                words = split_words(texts)
                hashes, first, uses = np.unique(words.hashes, return_index=True, return_counts=True)
                names = pa.array([words.word(i).decode() for i in first], pa.string())
                yield pa.RecordBatch.from_arrays([signed(hashes), names, pa.array(uses)], ["hash", "pre_token", "uses"])

    return (
        docs.mapInArrow(count, "hash long, pre_token string, uses long")
        .groupBy("hash")
        .agg(F.min("pre_token").alias("pre_token"), F.sum("uses").alias("uses"))
    )


def with_token_counts(pre_tokens: DataFrame, path: str) -> DataFrame:
    """(hash, uses, tokens): the tokenizer's number of tokens for each pre-token."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            order, counts, _ = word_tokenizer(path).encode_words(batch.column(1).to_pylist())
            tokens = np.empty(len(order), np.int32)
            tokens[order] = counts
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(tokens)], ["hash", "uses", "tokens"])

    return pre_tokens.mapInArrow(count, "hash long, uses long, tokens int")


def frequent_pre_tokens(counted: DataFrame) -> pd.DataFrame:
    """The pre-tokens used most often, FREQUENT at most, by hash; the cut is a number of uses, in steps of a tenth."""
    step = F.floor(F.log(F.col("uses")) * 10)
    sizes = sorted(counted.groupBy(step.alias("step")).count().collect(), reverse=True)  # a row per step, some hundred
    kept = np.cumsum([n for _, n in sizes]) <= FREQUENT
    least = min((s for (s, _), k in zip(sizes, kept) if k), default=None)
    return counted.filter(F.lit(False) if least is None else step >= least).select("hash", "tokens").toPandas().sort_values("hash")


def count_tokens(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    limit: int = 2048,
    path: str | None = None,
) -> DataFrame:
    """Count the tokens of every text: doc_id, n_bytes, n_tokens, over_limit (n_tokens > limit).

    A null text counts as empty, with 0 tokens. Rows that repeat an id or text give a row each; null ids stay null. An
    empty table gives an empty result. Other columns are not read.
    """
    source = docs.select(F.col(id_column).cast("long"), F.col(text_column).cast("string"))
    counted = stored(with_token_counts(pre_tokens(source), tokenizer_path(path)), "pre-tokens")
    frequent = frequent_pre_tokens(counted)
    keys, tokens = frequent["hash"].to_numpy(np.int64), frequent["tokens"].to_numpy(np.int64)

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            for first, texts in chunks(batch.column(1)):
                words = split_words(texts)
                hashes, owners = words.hashes.view(np.int64), words.texts()
                at = np.minimum(np.searchsorted(keys, hashes), max(len(keys) - 1, 0))
                known = keys[at] == hashes if len(keys) else np.zeros(len(hashes), bool)
                sums = np.bincount(owners[known], tokens[at[known]], len(texts)).astype(np.int64)
                rare, rare_owners, uses = counted_by_text(hashes[~known], owners[~known])
                n, more = len(texts), len(uses)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.concatenate([row + np.arange(n), row + rare_owners])),
                        pa.concat_arrays([batch.column(0).slice(first, n), pa.nulls(more, pa.int64())]),
                        pa.concat_arrays([pc.binary_length(texts).cast(pa.int64()), pa.nulls(more, pa.int64())]),
                        # a text's own row goes anywhere: it matches by number of bytes, not by hash
                        pa.array(np.concatenate([mix((row + np.arange(n)).view(np.uint64)).view(np.int64), rare])),
                        pa.array(np.concatenate([sums, uses])),
                    ],
                    ["row", "doc_id", "n_bytes", "hash", "amount"],
                )
                row += n

    parts = source.mapInArrow(frequencies, "row long, doc_id long, n_bytes long, hash long, amount long")
    amount = F.when(F.col("n_bytes").isNull(), F.col("amount") * F.col("tokens")).otherwise(F.col("amount"))
    return (
        parts.join(counted.select("hash", "tokens"), "hash", "left")
        .groupBy("row")
        .agg(F.max("doc_id").alias("doc_id"), F.max("n_bytes").alias("n_bytes"), F.sum(amount).alias("n_tokens"))
        .select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
    )
