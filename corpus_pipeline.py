"""Cleaning and packing of a text corpus: toxic documents go, near copies go, repeated passages go, the rest is packed.

Each stage takes (spark, docs, folder) and returns a DataFrame. run() writes every stage's result to the cluster's shared
folder and hands it to the next one, so that a lost executor never costs more than a stage. `docs` has the columns of the
table `documents`; all stages but the last return these columns. Rows that repeat an id count as one document: it goes if
one of its texts is toxic, stays if one of its texts stays among near copies, and has one row after that stage. Rows without
an id are always kept. Null texts count as empty. An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.llm import near_copies, packing, passages, toxicity
from cohortlab.llm.queries import documents, toxicity_labels
from cohortlab.llm.storage import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the toxicity grammar rejects."""
    scored = toxicity.score_texts(docs, toxicity_labels(spark, folder))
    rejected = scored.filter("predicted = 1").select("doc_id").distinct()
    return docs.join(rejected, "doc_id", "left_anti").select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies: five-word shingles, similarity 0.8 or more."""
    found = near_copies.near_copies(docs).groupBy("doc_id").agg(F.bool_or("kept").alias("kept"), F.count("*").alias("rows"))
    found = stored(found, "near-copies")
    left = docs.join(found.filter("not kept"), "doc_id", "left_anti").select(docs.columns)
    repeated = found.filter("doc_id is not null and rows > 1").select("doc_id")
    if repeated.isEmpty():
        return left
    once = left.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return left.join(repeated, "doc_id", "left_anti").select(docs.columns).unionByName(once.select(docs.columns))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove passages of 50 words or more that an earlier document has. Texts without any stay as they are."""
    found = passages.remove_passages(docs, with_rows=True)
    new = {"text": F.col("kept"), "n_chars": F.length("kept")}
    return found.select(
        *[F.when(F.col("n_removed") > 0, new[name]).otherwise(F.col("row")[name]).alias(name) if name in new else F.col("row")[name].alias(name) for name in docs.columns]
    )


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place the remaining documents' tokens in sequences of at most 2048."""
    return packing.pack(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("minhash_near_dedup", drop_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table `documents` of the folder."""
    docs = documents(spark, folder)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs
