"""Jobs over the tables `documents` and `embeddings` of a folder, one per operator, with production parameters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.llm import (
    byte_bpe,
    filter_audit,
    licenses,
    near_copies,
    packing,
    passages,
    personal_data,
    similar_vectors,
    token_counts,
    token_store,
    top_k,
    toxicity,
)
from cohortlab.llm.storage import new_folder
from cohortlab.sources.tables import table_path


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, "documents"))


def embeddings(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, "embeddings"))


def held_out() -> Column:
    """The quarter of the documents whose labels are never learned from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def toxicity_labels(spark: SparkSession, folder: str) -> DataFrame:
    """(text, toxic) of labelled documents that are not held out: as many as the operator learns from, by hash order."""
    labels = spark.read.parquet(table_path(folder, "labels")).select("doc_id", "toxic")
    chosen = labels.filter(~held_out() & F.col("toxic").isin(0, 1)).orderBy(F.xxhash64("doc_id")).limit(toxicity.SAMPLE_ROWS)
    return documents(spark, folder).join(F.broadcast(chosen), "doc_id").select("text", "toxic")


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Place every document's tokens in sequences of at most 2048."""
    return packing.pack(documents(spark, folder))


def count_document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 2048 tokens."""
    return token_counts.count_tokens(documents(spark, folder))


def encode_and_decode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's byte-level ids and of the bytes they decode to."""
    decoded = byte_bpe.decode_ids(byte_bpe.encode_texts(documents(spark, folder)))
    return decoded.select("doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))


def store_document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents' ids to binary shards, look every document up again and give its place and checksum."""
    docs, out = documents(spark, folder), new_folder(spark, "tokens")
    manifest = token_store.write_tokens(docs, out)
    found = token_store.read_tokens(docs, manifest, out)
    return token_store.with_corpus_start(found, manifest).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def link_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with a similarity of 0.85 or more over three-word shingles."""
    found = near_copies.near_copies(documents(spark, folder), size=3, percent=85)
    return found.select("doc_id", "n_shingles", "component_id", "kept")


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words removed from every document because a window of 50 words starts in an earlier document too."""
    found = passages.remove_passages(documents(spark, folder))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity scores of all documents, learned without the held-out ones."""
    scored = toxicity.score_texts(documents(spark, folder), toxicity_labels(spark, folder))
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")


def find_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that every document names."""
    return licenses.find_licenses(documents(spark, folder))


def search_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth one, by integer inner product."""
    table = embeddings(spark, folder)
    return top_k.top_k(table, table.filter("vec_id % 50 = 0"))


def link_similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of vectors with a cosine of 0.95 or more."""
    return similar_vectors.similar_vectors(embeddings(spark, folder))


def audit_quality_filters(spark: SparkSession, folder: str) -> DataFrame:
    """What each of five quality filters removes per source, in every order of the filters."""
    return filter_audit.audit_filters(documents(spark, folder), spark.read.parquet(table_path(folder, "labels")))


def find_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Certain personal data of every document, counted by kind, and the places of all that was found."""
    found = personal_data.personal_data(documents(spark, folder))
    certain = F.filter("spans", lambda span: span.certain)
    places = lambda spans: F.array_join(F.transform(spans, lambda span: F.concat_ws(":", span.kind, span.start, span.stop)), ",")
    kinds = F.transform(certain, lambda span: span.kind)
    counts = [
        (F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in personal_data.KINDS
    ]
    return found.select("doc_id", *counts, F.sha2(places(certain), 256).alias("base_sha256"), places("spans").alias("spans"))
