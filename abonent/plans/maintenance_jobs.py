"""Registry reloads and database snapshots."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from abonent.functions.timebands import after_quiet_hours, ts_lit
from abonent.operators import maintenance, messaging
from abonent.plans.defaults import AS_OF, ZONE
from abonent.plans.outputs import append_output
from abonent.session import fresh_dir, prepare
from abonent.sources.schemas import BILLING_TABLES, SCHEMAS
from abonent.sources.tables import Tables, latest_version, next_version, table_path


def _empty(spark: SparkSession, name: str) -> DataFrame:
    return spark.createDataFrame([], SCHEMAS[name])


def device_registry_refresh(
    spark: SparkSession, tables_dir: str, as_of=AS_OF, current: DataFrame | None = None
) -> DataFrame:
    """Device allow-list from the newest valid inventory reply, else the current list."""
    t = Tables(prepare(spark), tables_dir)
    cur = current if current is not None else _empty(spark, "radcheck")
    return maintenance.refresh_devices(t.service_replies, cur, as_of)


def router_registry_refresh(
    spark: SparkSession, tables_dir: str, as_of=AS_OF, secret_ref: str = "configured-secret",
    current: DataFrame | None = None,
) -> DataFrame:
    """Router registry from the newest valid inventory reply, each with the configured secret."""
    t = Tables(prepare(spark), tables_dir)
    cur = current if current is not None else _empty(spark, "nas")
    return maintenance.refresh_routers(t.service_replies, cur, as_of, secret_ref)


def run_registry_refresh(spark: SparkSession, tables_dir: str, out_dir: str, as_of=AS_OF) -> str:
    """Write the reloaded allow-list as the next version under ``out_dir``; without a valid reply it equals the last."""
    newest = latest_version(spark, f"{out_dir}/radcheck")
    current = None if newest is None else spark.read.parquet(newest)
    refreshed = device_registry_refresh(spark, tables_dir, as_of, current)
    target = next_version(spark, f"{out_dir}/radcheck")
    refreshed.write.mode("errorifexists").parquet(target)
    return target


def run_router_registry_refresh(
    spark: SparkSession, tables_dir: str, out_dir: str, secret_ref: str, as_of=AS_OF
) -> str:
    """Write the reloaded router registry as the next version; without a valid reply it equals the last."""
    newest = latest_version(spark, f"{out_dir}/nas")
    current = None if newest is None else spark.read.parquet(newest)
    target = next_version(spark, f"{out_dir}/nas")
    router_registry_refresh(spark, tables_dir, as_of, secret_ref, current).write.parquet(target)
    return target


def run_snapshot_retention(
    spark: SparkSession, listing: DataFrame, manifest: DataFrame, out_dir: str, prefix: str, as_of=AS_OF,
    keep: timedelta = timedelta(days=7),
) -> str:
    """Write the list of old copies to delete, one folder per destination, as a new version; deletes nothing."""
    target = next_version(spark, f"{out_dir}/expired_snapshots")
    expired = maintenance.expired_snapshots(listing, manifest, prefix, as_of, keep)
    expired.write.partitionBy("destination").parquet(target)
    return target


def database_snapshot(
    spark: SparkSession, tables_dir: str, as_of=AS_OF, zone: str = ZONE, prefix: str = "billing",
    database: str = "main", destinations: list[str] | None = None,
) -> DataFrame:
    """Compressed copies of every billing table to each destination, and the manifest.

    Destinations default to two fresh folders under the shared working
    folder. The manifest is also written beside the copies.
    """
    prepare(spark)
    dests = destinations or [fresh_dir(spark, "snapshots-a"), fresh_dir(spark, "snapshots-b")]
    run = maintenance.run_name(prefix, database, as_of, zone)
    # Copies hold every column of the source, declared or not.
    tables = {n: spark.read.parquet(table_path(tables_dir, n)) for n in BILLING_TABLES}
    return maintenance.snapshot_tables(spark, tables, dests, run)


def run_database_snapshot(
    spark: SparkSession, tables_dir: str, destinations: list[str], out_dir: str, staff: DataFrame,
    as_of=AS_OF, zone: str = ZONE, prefix: str = "billing", database: str = "main",
) -> tuple[DataFrame, DataFrame]:
    """Copy every billing table to each destination and append the manifest.

    When no destination got a full copy, each administrator gets one outbox
    message, held outside quiet hours. Returns the manifest and these messages;
    repeating a run adds neither.
    """
    manifest = database_snapshot(spark, tables_dir, as_of, zone, prefix, database, destinations)
    append_output(spark, out_dir, "snapshot_manifest", manifest, ["run", "destination", "table"])
    failed = messaging.failed_snapshots(manifest).select("run", F.lit("snapshot").alias("kind"), F.lit(1).alias("count"))
    alerts = messaging.admin_alerts(failed, staff, keep=["run"]).withColumn("send_at", after_quiet_hours(ts_lit(as_of), zone))
    rows = messaging.build_outbox(
        alerts, F.col("kind"), messaging.templates_frame(spark), F.col("run"), as_of, phone="phone_mob"
    )
    return manifest, append_output(spark, out_dir, "outbox", rows, ["message_key"])
