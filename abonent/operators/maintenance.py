"""Table maintenance: idempotent appends, keyed updates, guarded reloads, snapshots.

Parquet tables take no UPDATE or MERGE, so every change writes a new
snapshot next to the old one and never over an input. Appends skip keys
already present, so a retried job converges instead of posting twice.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from abonent.functions.text import json_object
from abonent.functions.timebands import instant, local_datetime, ts_lit
from abonent.operators.ids import dense_ids, max_id
from abonent.sources.tables import path_exists


def new_rows(target: DataFrame, rows: DataFrame, key: list[str]) -> DataFrame:
    """Rows whose key is not yet in ``target`` (and one row per key).

    The target's matching keys are found first with a semi-join whose build
    side is the new rows, so when a run adds few rows to a large table,
    adaptive execution can broadcast them into the target scan instead of
    shuffling the whole target.
    """
    fresh = rows.dropDuplicates(key)
    present = target.select(*key).join(fresh.select(*key), key, "left_semi")
    return fresh.join(present, key, "left_anti").select(*rows.columns)


def append_rows(target: DataFrame, rows: DataFrame, key: list[str], path: str) -> DataFrame:
    """Append rows with unseen keys to the table at ``path``; returns what was appended."""
    added = new_rows(target, rows, key)
    added.write.mode("append").parquet(path)
    return added


def with_new_ids(rows: DataFrame, target: DataFrame, id_col: str, order_by: str) -> DataFrame:
    """Allocate dense ids after the target's current maximum, in ``order_by`` order."""
    return dense_ids(rows, order_by, max_id(target, id_col), id_col)


def apply_changes(target: DataFrame, changes: DataFrame, key: list[str], columns: list[str]) -> DataFrame:
    """Keyed update: matched rows take the named columns (NULL included); others pass through.

    Unknown keys in ``changes`` are ignored.
    """
    incoming = changes.select(*key, *[F.col(c).alias(f"_new_{c}") for c in columns]).withColumn(
        "_hit", F.lit(True)
    )
    joined = target.join(incoming, key, "left")
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    out = joined
    for c in columns:
        out = out.withColumn(c, F.when(hit, F.col(f"_new_{c}")).otherwise(F.col(c)))
    return out.select(*target.columns)


def ensure_categories(existing: DataFrame, wanted: DataFrame) -> DataFrame:
    """Categories to insert: wanted ids that are absent; an existing one is never renamed."""
    return wanted.join(existing.select("category"), "category", "left_anti")


# --- guarded registry reloads ------------------------------------------------------

def latest_valid_inventory(replies: DataFrame, service: str, as_of, at_once: int = 8) -> DataFrame | None:
    """The newest inventory payload whose body is JSON with code 0 and a non-null result array.

    One row with ``result`` as an array of string arrays, or None without a
    valid reply. Replies are parsed from the newest on, ``at_once`` at a time,
    until one is valid.
    """
    older = replies.filter(
        (F.col("service") == service) & (F.col("kind") == "inventory") & (F.col("ts") <= ts_lit(as_of))
    )
    code_is_int = F.regexp_like(F.col("body"), F.lit(r'"code"\s*:\s*-?[0-9]+\s*[,}]'))
    parsed = json_object(F.col("body"), "code: int, result: array<array<string>>")
    at = lambda reply: F.timestamp_micros(F.lit(reply["at"]))
    newest_first = lambda rows: rows.orderBy(F.desc("ts"), F.desc("reply_id"))
    place = [F.unix_micros("ts").alias("at"), "reply_id"]
    while next_ := newest_first(older).limit(at_once).select(*place).collect():
        last = next_[-1]
        later = (F.col("ts") > at(last)) | ((F.col("ts") == at(last)) & (F.col("reply_id") >= last["reply_id"]))
        read = older.filter(later).withColumn("_p", parsed)
        valid = read.filter(code_is_int & (F.col("_p.code") == 0) & F.col("_p.result").isNotNull())
        best = newest_first(valid.select("ts", "reply_id")).limit(1).select(*place).first()
        if best:
            chosen = valid.filter((F.col("ts") == at(best)) & F.col("reply_id").eqNullSafe(best["reply_id"]))
            return chosen.limit(1).select("_p.result")
        older = older.filter(~later)
    return None


def refresh_devices(replies: DataFrame, current: DataFrame, as_of) -> DataFrame:
    """Device allow-list from the newest valid inventory; repeated items kept."""
    payload = latest_valid_inventory(replies, "devices", as_of)
    if payload is None:
        return current.select("username", "attribute", "op", "value")
    return payload.select(F.explode("result").alias("_item")).select(
        F.get(F.col("_item"), 0).alias("username"),
        F.lit("Auth-Type").alias("attribute"), F.lit(":=").alias("op"), F.lit("Accept").alias("value"),
    )


def refresh_routers(replies: DataFrame, current: DataFrame, as_of, secret_ref: str) -> DataFrame:
    """Router registry from the newest valid inventory; the secret comes only from configuration."""
    payload = latest_valid_inventory(replies, "routers", as_of)
    if payload is None:
        return current.select("nasname", "secret")
    return payload.select(F.explode("result").alias("_item")).select(
        F.get(F.col("_item"), 0).alias("nasname"), F.lit(secret_ref).alias("secret"),
    )


# --- snapshots ---------------------------------------------------------------------

def run_name(prefix: str, database: str, as_of, zone: str) -> str:
    """``prefix-database--yyyy-MM-dd-HH-mm`` in local time."""
    return f"{prefix}-{database}--{local_datetime(as_of, zone).strftime('%Y-%m-%d-%H-%M')}"


def snapshot_tables(
    spark: SparkSession, tables: dict[str, DataFrame], destinations: list[str], run: str
) -> DataFrame:
    """Write a zstd-compressed copy of each table to each destination; returns the manifest.

    The rows are counted while they are written, so rows that land meanwhile
    make no copy look bad; ``ok`` is true when the copy reads back with that
    count, which Parquet answers from file footers. A finished copy of the same run is
    recognised and kept. A destination that cannot be written gets ``ok``
    false for that table.
    """
    manifest = []
    for name, df in tables.items():
        copied: dict[str, tuple[int, bool]] = {}
        for dest in destinations:
            target = f"{dest.rstrip('/')}/{run}/{name}"
            try:
                done = path_exists(spark, f"{target}/_SUCCESS")
                if not done:
                    seen = Observation()
                    df.observe(seen, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").option(
                        "compression", "zstd"
                    ).parquet(target)
                held = spark.read.parquet(target).count()
                rows = held if done else seen.get["rows"]
                copied[dest] = (rows, held == rows)
            except Exception:
                continue
        rows = max((n for n, _ in copied.values()), default=None)
        if rows is None:  # no copy was written, so none was counted
            rows = df.count()
        manifest += [(run, dest, name, *copied.get(dest, (rows, False))) for dest in destinations]
    return spark.createDataFrame(
        manifest, "run string, destination string, table string, rows bigint, ok boolean"
    )


def expired_snapshots(
    listing: DataFrame, manifest: DataFrame, prefix: str, as_of, keep: timedelta = timedelta(days=7)
) -> DataFrame:
    """Old snapshot files to remove: plain files whose name contains ``prefix`` and
    strictly older than ``keep``, only at destinations where the new copy succeeded.
    Lists them; deletes nothing."""
    good = manifest.groupBy("destination").agg(F.bool_and("ok").alias("_ok")).filter("_ok")
    cutoff = ts_lit(instant(as_of) - keep)
    old = listing.filter(
        (F.col("type") == "file") & F.col("name").contains(prefix) & (F.col("modified") < cutoff)
    )
    return old.join(good.select("destination"), "destination", "left_semi").select("destination", "name", "modified")
