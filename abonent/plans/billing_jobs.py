"""Billing jobs over a folder of landed tables: ratings, audiences, shifts, bonuses."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from abonent.operators import billing, debtors, history
from abonent.plans.defaults import AS_OF, ZONE
from abonent.plans.outputs import write_snapshot
from abonent.session import prepare
from abonent.functions.timebands import ts_lit
from abonent.operators import maintenance
from abonent.session import ensure_checkpoint_dir
from abonent.sources.tables import Tables, load_subscribers, next_version, table_path, path_exists

MID_FEBRUARY = datetime(2025, 2, 15, tzinfo=timezone.utc)


def discount_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per subscriber, the seven discount attributes as text columns."""
    t = Tables(prepare(spark), tables_dir)
    return billing.discount_profile(t.users_custom_fields)


def monthly_charge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every subscriber's next monthly charge."""
    t = Tables(prepare(spark), tables_dir)
    return billing.monthly_charge(t.users, t.packets, t.users_custom_fields)


def amount_due(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every subscriber's shortfall of funds against the next charge."""
    t = Tables(prepare(spark), tables_dir)
    return billing.amount_due(t.users, t.packets, t.users_custom_fields)


def payment_reminder_audience(
    spark: SparkSession, tables_dir: str, as_of=AS_OF, days: int = 2, zone: str = ZONE
) -> DataFrame:
    """Who must top up before their billing day ``days`` ahead, and by how much."""
    t = Tables(prepare(spark), tables_dir)
    return billing.payment_reminder_audience(
        t.users, t.packets, t.users_custom_fields, as_of, days, zone
    )


def reminder_audience(
    spark: SparkSession, tables_dir: str, kind: str, as_of=AS_OF, zone: str = ZONE,
    days: int | None = None,
) -> DataFrame:
    """The audience of one reminder kind: payment, block, stop or credit."""
    t = Tables(prepare(spark), tables_dir)
    return billing.reminder_audience(
        kind, t.users, t.packets, t.users_custom_fields, t.bugh_plategi_stat,
        t.bugh_uslugi_stat, as_of, zone, days,
    )


def daily_reminder_run(
    spark: SparkSession, tables_dir: str, as_of=AS_OF, zone: str = ZONE
) -> DataFrame:
    """All four reminder audiences of the daily run, one row per (kind, uid)."""
    t = Tables(prepare(spark), tables_dir)
    return billing.daily_reminder_run(
        t.users, t.packets, t.users_custom_fields, t.bugh_plategi_stat, t.bugh_uslugi_stat,
        as_of, zone,
    )


def billing_day_shift(
    spark: SparkSession, tables_dir: str, as_of=AS_OF, zone: str = ZONE, days: int = 1, back: int = 2
) -> DataFrame:
    """Change set of the billing-day shift for recently unblocked subscribers."""
    t = Tables(prepare(spark), tables_dir)
    return billing.billing_day_shift(t.users, t.packets, t.logs, as_of, zone, days, back)


def birthday_bonus(
    spark: SparkSession, tables_dir: str, as_of=AS_OF, zone: str = ZONE, amount: str = "90.00"
) -> DataFrame:
    """Birthday bonus ledger rows not yet posted for the local date."""
    t = Tables(prepare(spark), tables_dir)
    return billing.birthday_bonus(
        t.users, t.users_custom_fields, t.addons_pay_api, as_of, zone, amount
    )


def discount_removal_notices(
    spark: SparkSession, tables_dir: str, as_of=AS_OF,
    window: timedelta = timedelta(minutes=1), zone: str = ZONE,
) -> DataFrame:
    """Subscribers whose discount the system just removed, with the send time."""
    t = Tables(prepare(spark), tables_dir)
    return billing.discount_removals(t.users, t.logs, as_of, window, zone)


def income_forecast(spark: SparkSession, tables_dir: str, as_of=AS_OF, days: int = 30, zone: str = ZONE) -> DataFrame:
    """Charges due on each of the coming dates, and the part that funds don't cover."""
    t = Tables(prepare(spark), tables_dir)
    return billing.income_forecast(t.users, t.packets, t.users_custom_fields, as_of, days, zone)


def subscribers_as_of(spark: SparkSession, tables_dir: str, as_of=MID_FEBRUARY) -> DataFrame:
    """The subscriber table as it stood at ``as_of``, rebuilt from the change log."""
    t = Tables(prepare(spark), tables_dir)
    return history.subscribers_as_of(t.users, t.logs, as_of)


def linked_debtors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active subscribers connected through phones to a blocked account in debt."""
    t = Tables(prepare(spark), tables_dir)
    return debtors.linked_debtors(t.users, t.sms_logs)


def load_subscribers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conformed subscriber rows of a landed copy (quarantine is a second output)."""
    prepare(spark)
    rows, _ = load_subscribers(spark.read.parquet(table_path(tables_dir, "users")))
    return rows


def run_load_subscribers(spark: SparkSession, source: DataFrame, out_dir: str) -> tuple[str, str]:
    """Write the conformed subscribers and, beside them, the quarantined rows with a reason.

    ``source`` is a landed copy or a partitioned database read
    (``sources.tables.read_users_jdbc``). Both outputs go to new version
    folders, so an interrupted load leaves the previous one readable.
    """
    prepare(spark)
    rows, quarantine = load_subscribers(source)
    rows_path = next_version(spark, f"{out_dir}/users")
    rows.write.mode("errorifexists").parquet(rows_path)
    quarantine_path = next_version(spark, f"{out_dir}/users_quarantine")
    quarantine.write.mode("errorifexists").parquet(quarantine_path)
    return rows_path, quarantine_path


def current_subscribers(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """The landed subscribers with the billing-day shifts written under ``out_dir`` that have not landed yet.

    A shift holds while the landed subscriber still has the day it was moved from.
    """
    landed, path = Tables(spark, tables_dir).users, f"{out_dir}/logs"
    if not path_exists(spark, path):
        return landed
    audit = spark.read.parquet(path).filter(F.col("valuename") == "date_abonka")
    shifts = audit.groupBy("uid", F.col("oldvalue").cast("int").alias("date_abonka")).agg(
        F.max(F.struct("date", F.col("newvalue").cast("int").alias("day"))).alias("_s")
    )
    moved = landed.join(shifts, ["uid", "date_abonka"], "left")
    return moved.withColumn("date_abonka", F.coalesce("_s.day", "date_abonka")).select(*landed.columns)


def run_billing_day_shift(
    spark: SparkSession, tables_dir: str, out_dir: str, as_of=AS_OF, zone: str = ZONE, days: int = 1,
    back: int = 2, part_ids: int | None = None,
) -> DataFrame:
    """Append one audit row per change, then write the next users snapshot.

    Subscribers are read from the landed table as it is now, together with
    the shifts of earlier runs, so new subscribers and deposits count. Audit
    rows (stuffid 0, logtypeid 1, valuename ``date_abonka``, old and new day
    as text, dated ``as_of``) record each shift; the users snapshot is a new
    version folder with only ``date_abonka`` changed. A re-run with the same
    ``as_of`` changes nothing. With ``part_ids`` only changed parts of the
    snapshot are written (see ``write_snapshot``).
    """
    t = Tables(prepare(spark), tables_dir)
    users = current_subscribers(spark, tables_dir, out_dir)
    ensure_checkpoint_dir(spark)
    changes = billing.billing_day_shift(users, t.packets, t.logs, as_of, zone, days, back).checkpoint(eager=True)
    shifted = changes.select("uid", F.col("new_day").alias("date_abonka"))
    nxt = maintenance.apply_changes(users, shifted, ["uid"], ["date_abonka"])
    write_snapshot(spark, out_dir, "users", nxt, "uid", part_ids)
    changes.select(
        "uid", "gid", F.lit(0).cast("long").alias("stuffid"), F.lit(1).alias("logtypeid"),
        ts_lit(as_of).alias("date"), F.lit("date_abonka").alias("valuename"),
        F.col("old_day").cast("string").alias("oldvalue"), F.col("new_day").cast("string").alias("newvalue"),
    ).write.mode("append").parquet(f"{out_dir}/logs")
    return changes


def run_birthday_bonus(
    spark: SparkSession, tables_dir: str, out_dir: str, as_of=AS_OF, zone: str = ZONE, amount: str = "90.00"
) -> DataFrame:
    """Post birthday bonuses to ``out_dir/addons_pay_api``, ensuring category -1 first.

    The bonus rows already skip subscribers with a bonus on the same local
    date in the ledger as written, so a re-run posts nothing.
    """
    from abonent.plans.payment_jobs import current_ledger, post_to_ledger

    t = Tables(prepare(spark), tables_dir)
    ledger = current_ledger(spark, tables_dir, out_dir)
    rows = billing.birthday_bonus(t.users, t.users_custom_fields, ledger, as_of, zone, amount)
    rows = rows.withColumn("comment", F.lit("Birthday bonus"))
    return post_to_ledger(spark, tables_dir, out_dir, rows, ledger, [(-1, "Birthday bonus")], "user_ref")
