"""A content-addressed web archive.

Payload bytes are stored once under their SHA-256, record headers apart from
them exactly as a WARC file would hold them. Records are rebuilt by joining the
two. Large payloads that occur again become revisit records that name the
record holding the response.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

REVISIT_FROM = 1000  # bytes from which an equal payload is a revisit
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _line(name: str, value: Column) -> Column:
    return F.when(value.isNotNull(), F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit("\r\n"))).otherwise("")


def write_archive(pages: DataFrame, folder: str, fetched: datetime | None = None) -> None:
    """Write one record per page (page_id, url, html), fetched at one time (default: now), under ``folder``.

    Of equal payloads of at least ``REVISIT_FROM`` bytes the largest page_id is
    the response and the others revisit it; smaller payloads are all responses,
    though their bytes are stored once too. A null html is an empty payload, a
    null url has no target line; line breaks in a url are percent-encoded.
    """
    date = (fetched or datetime.now(timezone.utc)).astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.encode(F.coalesce(F.col("html"), F.lit("")), "UTF-8")
    rows = pages.select("page_id", "url", payload.alias("payload"))
    heads = rows.select(
        "page_id", "url", F.octet_length("payload").alias("bytes"), F.sha2("payload", 256).alias("address"),
        F.sha1("payload").alias("sha1"),
    )
    holders = heads.groupBy("address").agg(F.max("page_id").alias("holder"))
    revisit = (F.col("bytes") >= REVISIT_FROM) & ~F.col("page_id").eqNullSafe(F.col("holder"))
    url = F.replace(F.replace(F.col("url"), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    header = F.concat(
        F.lit("WARC/1.1\r\n"),
        _line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        _line("WARC-Record-ID", F.concat(F.lit("<urn:page:"), F.col("page_id").cast("string"), F.lit(">"))),
        _line("WARC-Date", F.lit(date)),
        _line("WARC-Target-URI", url),
        _line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("sha1"))),
        _line("WARC-Refers-To", F.when(revisit, F.concat(F.lit("<urn:page:"), F.col("holder").cast("string"), F.lit(">")))),
        _line("WARC-Profile", F.when(revisit, F.lit(_PROFILE))),
        _line("Content-Type", F.lit("text/html; charset=utf-8")),
        _line("Content-Length", F.when(revisit, 0).otherwise(F.col("bytes"))),
        F.lit("\r\n"),
    )
    heads.join(holders, "address").select(header.alias("header"), "address").write.parquet(f"{folder}/headers")
    named = rows.filter(F.col("page_id").isNotNull()).withColumn("address", F.sha2("payload", 256))
    keys = ["page_id", "address"]
    # An address has one holder, but the holder's row may occur several times.
    held = named.join(holders.withColumnRenamed("holder", "page_id"), keys, "left_semi").dropDuplicates(keys)
    # Payloads of null ids have a holder only if an equal one has an id.
    unnamed = heads.join(holders.filter(F.col("holder").isNull()), "address", "left_semi").select("address").distinct()
    lone = rows.filter(F.col("page_id").isNull()).withColumn("address", F.sha2("payload", 256)).join(unnamed, "address")
    stored = held.select("address", "payload").unionByName(
        lone.groupBy("address").agg(F.min("payload").alias("payload"))
    )
    stored.write.option("compression", "zstd").parquet(f"{folder}/payloads")


def read_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """The stored payloads by address; reading fails if bytes don't match their address."""
    stored = spark.read.parquet(f"{folder}/payloads")
    sound = F.when(F.sha2("payload", 256) == F.col("address"), F.col("payload")).otherwise(
        F.raise_error(F.concat(F.lit("damaged payload "), F.col("address"))).cast("binary")
    )
    return stored.select("address", sound.alias("payload"))


def header_value(name: str) -> Column:
    """The value of one header line, null if the line is absent."""
    return F.nullif(F.regexp_extract("header", rf"\r\n{name}: ([^\r\n]*)", 1), F.lit(""))


def read_archive(spark: SparkSession, folder: str, **measures: Column) -> DataFrame:
    """The records with their payloads: page_id, url, record_type, refers_to, header, payload.

    ``measures`` are expressions on ``payload`` to return in its place; they are
    computed once per stored payload, so the bytes themselves need not move.
    """
    wanted = [c.alias(name) for name, c in (measures or {"payload": F.col("payload")}).items()]
    page = lambda name: F.regexp_extract(F.coalesce(header_value(name), F.lit("")), r"<urn:page:(-?\d+)>", 1)
    records = spark.read.parquet(f"{folder}/headers").select(
        F.nullif(page("WARC-Record-ID"), F.lit("")).cast("long").alias("page_id"),
        header_value("WARC-Target-URI").alias("url"),
        header_value("WARC-Type").alias("record_type"),
        F.nullif(page("WARC-Refers-To"), F.lit("")).cast("long").alias("refers_to"),
        "header",
        "address",
    )
    return records.join(read_payloads(spark, folder).select("address", *wanted), "address").drop("address")


def record_bytes() -> Column:
    """A whole WARC record from the ``header`` and ``payload`` of ``read_archive``."""
    body = F.when(F.col("record_type") == "revisit", F.lit(b"")).otherwise(F.col("payload"))
    return F.concat(F.encode("header", "UTF-8"), body, F.lit(b"\r\n\r\n"))
