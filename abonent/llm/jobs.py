"""Corpus jobs over a folder of tables: each applies one operator to a whole table."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from abonent.llm import (
    archive,
    chat,
    language,
    licenses,
    near_copies,
    negatives,
    neighbours,
    packing,
    phrases,
    pieces,
    quality,
    repeats,
    vector_codes,
)
from abonent.llm.frames import tokenizer_file
from abonent.session import fresh_dir, materialize


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def phrase_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Phrase fingerprints of all documents and how they withstand an edit of the last quarter."""
    return phrases.compare_with_edits(_table(spark, tables_dir, "documents"))


def piece_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids and decoded text of every document, as digests."""
    documents = _table(spark, tables_dir, "documents")
    return pieces.encode_documents(documents, tokenizer_file("piece_bpe_32k.model"), keep_ids=False)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document by a model that never saw a quarter of them."""
    documents = _table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = language.fit(documents.filter(~held_out))
    found = language.identify(documents.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def page_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages, then read the records back with size and digest of their payloads."""
    folder = fresh_dir(spark, "archive")
    archive.write_archive(_table(spark, tables_dir, "pages"), folder)
    size, digest = F.octet_length("payload").cast("long"), F.sha1("payload")
    records = archive.read_archive(spark, folder, payload_bytes=size, payload_digest=digest)
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in training sequences of 2,048 tokens."""
    return packing.pack_documents(_table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    embeddings = _table(spark, tables_dir, "embeddings")
    return neighbours.search(embeddings, embeddings.filter(F.col("vec_id") % 20 == 0))


def near_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near copies among all documents: three-word shingles, 85 percent overlap."""
    return near_copies.near_copies(_table(spark, tables_dir, "documents"), words=3, percent=85)


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What remains of every document without the 50-byte passages that earlier documents have."""
    found = repeats.find_repeats(_table(spark, tables_dir, "documents"), length=50)
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["begin"])
    return found.select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """Format conversations as token trees and read them back as digests."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    return chat.read_conversations(chat.format_conversations(conversations, ranks), ranks)


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License notices in all documents."""
    return licenses.scan_licenses(_table(spark, tables_dir, "documents"))


def embedding_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Four-byte codes of all embeddings with their errors, summed also over equal labels."""
    codes, books = vector_codes.encode_vectors(_table(spark, tables_dir, "embeddings"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    totals = codes.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    code = F.lower(F.array_join(F.transform("code", lambda c: F.lpad(F.hex(c), 2, "0")), ""))
    return codes.join(totals, F.col("label").eqNullSafe(F.col("_label"))).select(
        F.col("id").alias("vec_id"), code.alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of all documents by rules that never saw a third of them."""
    documents = _table(spark, tables_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    measured = quality.statistics("text")
    rows = materialize(
        documents.select("doc_id", held_out.alias("held_out"), *[c.alias(n) for n, c in measured.items()]), "statistics"
    )
    marks = _table(spark, tables_dir, "labels").select("doc_id", "quality")
    labelled = materialize(quality.sample_of(rows.filter(~F.col("held_out")).join(marks, "doc_id"), "doc_id"), "labelled")
    model = quality.fit_rules(labelled, list(measured), "quality")
    scored = rows.select("doc_id", "held_out", model.score().alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def hard_negatives(embeddings: DataFrame) -> DataFrame:
    """Hard negatives for every hundredth embedding."""
    return negatives.mine_negatives(embeddings, F.col("id") % 100 == 0)
