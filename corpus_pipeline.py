"""From raw documents to training sequences.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame; all but the
last return the columns of ``documents``. ``run`` writes every stage's result
before the next one reads it, so a lost executor never repeats earlier stages.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from abonent.llm.frames import tokenizer_file
from abonent.session import discard, materialize
from abonent.llm.language import UNKNOWN, fit, has_letter, identify
from abonent.llm.near_copies import near_copies
from abonent.llm.packing import pack_documents
from abonent.llm.repeats import find_repeats

PASSAGE_BYTES = 100  # shorter repeats are common phrases
SEQUENCE_TOKENS = 2048


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Name the language of documents that have none, and drop those in no language.

    Null and empty texts and texts without a letter are in no language. Where no
    document is labelled with a language, all texts with a letter stay as they are.
    """
    model = fit(docs)
    if not model.languages:
        return docs.filter(has_letter("text"))
    found = identify(docs, model)
    return found.filter(F.col("lang_pred") != UNKNOWN).withColumn("lang", F.coalesce("lang", "lang_pred")).select(*docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the smallest doc_id of each group of near copies (five-word shingles, 80 percent).

    Rows without a doc_id stay, and so do rows that share one.
    """
    copies = near_copies(docs).filter(~F.col("kept")).select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def without_repeats(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages that an earlier document has; a document that is left empty goes."""
    others = tuple(c for c in docs.columns if c not in ("doc_id", "text", "n_chars"))
    found = find_repeats(docs, PASSAGE_BYTES, keep=others, whole_characters=True)
    text = F.decode("kept", "UTF-8")
    whole = found.filter((F.size("spans") == 0) | (F.octet_length("kept") > 0))
    return whole.withColumn("text", text).withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack what remains into training sequences, token ids included."""
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.tiktoken"), SEQUENCE_TOKENS, keep_ids=True)


STAGES = [
    ("language", known_language),
    ("near copies", one_of_each),
    ("repeated passages", without_repeats),
    ("packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``tables_dir``."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs


def stage_changes(before: DataFrame, after: DataFrame, stage: str) -> DataFrame:
    """Per source, how many documents a stage got, dropped, cut and left as they were."""
    size = F.coalesce(F.octet_length("text"), F.lit(0))
    left = after.groupBy(F.col("doc_id").alias("_id"), F.col("source").alias("_source")).agg(F.sum(size).alias("_left"))
    told = before.groupBy("doc_id", "source").agg(F.count(F.lit(1)).alias("_n"), F.sum(size).alias("_had")).join(
        left, F.col("doc_id").eqNullSafe(F.col("_id")) & F.col("source").eqNullSafe(F.col("_source")), "left"
    )
    some = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("_n"))), F.lit(0)).alias
    gone, cut = F.col("_left").isNull(), F.col("_left") < F.col("_had")
    return told.groupBy("source").agg(
        F.sum("_n").alias("documents"), some(gone)("dropped"), some(cut)("cut"), some(~gone & ~cut)("kept")
    ).select(F.lit(stage).alias("stage"), "*")


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each stage before packing, which keeps everything, does to the documents of each source.

    A stage is counted as soon as it has run. Its input and its shuffle files go
    then, so that the disk holds one stage at a time.
    """
    cleanup = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(cleanup)
    spark.conf.set(cleanup, "true")
    try:
        docs, parts = spark.read.parquet(f"{tables_dir}/documents.parquet"), []
        for name, stage in STAGES[:-1]:
            after = materialize(stage(spark, docs, tables_dir), name.replace(" ", "-"))
            parts.append(materialize(stage_changes(docs, after, name), "stage-changes"))
            discard(docs)
            docs = after
        discard(docs)
    finally:
        spark.conf.set(cleanup, before)
    return reduce(DataFrame.unionByName, parts)
