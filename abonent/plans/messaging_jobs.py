"""Greeting, notice and outbox jobs over a folder of landed tables."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from abonent.functions.timebands import local_date
from abonent.operators import billing, messaging, network, payments
from abonent.plans.defaults import AS_OF, ZONE
from abonent.session import prepare
from abonent.sources.tables import Tables

# Evaluation dates on which the seasonal greetings have an audience.
NEW_YEAR_AS_OF = datetime(2024, 12, 31, 6, 0, tzinfo=timezone.utc)
WOMENS_DAY_AS_OF = datetime(2025, 3, 8, 6, 0, tzinfo=timezone.utc)


def birthday_greetings(
    spark: SparkSession, tables_dir: str, as_of=AS_OF, zone: str = ZONE, seed: str = "greetings"
) -> DataFrame:
    """One birthday greeting per phone, with the template variant."""
    t = Tables(prepare(spark), tables_dir)
    return messaging.birthday_audience(t.users, as_of, zone, seed)


def new_year_greetings(spark: SparkSession, tables_dir: str, as_of=NEW_YEAR_AS_OF, zone: str = ZONE) -> DataFrame:
    """On a December day, one greeting per phone naming the coming year."""
    t = Tables(prepare(spark), tables_dir)
    return messaging.new_year_audience(t.users, as_of, zone)


def womens_day_greetings(
    spark: SparkSession, tables_dir: str, as_of=WOMENS_DAY_AS_OF, zone: str = ZONE, country: str = "RU",
) -> DataFrame:
    """On 8 March, one greeting per phone whose given name is classed female in the names table."""
    t = Tables(prepare(spark), tables_dir)
    return messaging.womens_day_audience(t.users, t.names, as_of, zone, country)


def unwarned_blocks(spark: SparkSession, tables_dir: str, as_of=AS_OF, days: int = 5) -> DataFrame:
    """Subscribers who were blocked although no payment reminder had reached them."""
    t = Tables(prepare(spark), tables_dir)
    return messaging.unwarned_blocks(t.users, t.logs, t.sms_logs, as_of, days)


def outbox(
    spark: SparkSession, tables_dir: str, as_of=AS_OF, zone: str = ZONE,
    receipt_base: str = "https://receipts.example/",
) -> DataFrame:
    """Rendered messages of every subscriber kind for one evaluation time, with stable keys.

    Reminders carry their amount, date and a payment link; notices their
    occasion; greetings their name and template variant. The key hashes the
    kind, the phone, the subscriber and the occasion, so a re-run renders the
    same keys. Seasonal greetings appear only on their days.
    """
    t = Tables(prepare(spark), tables_dir)
    templates = messaging.templates_frame(spark)
    reminders = billing.daily_reminder_run(
        t.users, t.packets, t.users_custom_fields, t.bugh_plategi_stat, t.bugh_uslugi_stat, as_of, zone
    )
    day = timedelta(days=1)
    receipts = payments.receipt_notices(t.receipts, as_of, day, receipt_base).select(
        F.col("user_id").alias("uid"), F.col("phone").alias("sms_tel"), "url"
    )
    audiences = [
        (F.col("kind"), reminders.withColumn("amount_minor", (F.col("amount") * 100).cast("long")).withColumn(
            "url", payments.payment_link("https://pay.terminal.example/pay", "1000-01"))),
        ("discount", billing.discount_removals(t.users, t.logs, as_of, day, zone)),
        ("login", network.subscriber_logins(t.users, t.logs_auth_cabinet, as_of, timedelta(hours=1))),
        ("boost", network.boost_notices(t.users, t.bugh_uslugi_stat, as_of, day)),
        ("receipt", receipts),
        ("birthday", messaging.birthday_audience(t.users, as_of, zone)),
        ("new_year", messaging.new_year_audience(t.users, as_of, zone)),
        ("womens_day", messaging.womens_day_audience(t.users, t.names, as_of, zone)),
    ]
    today = F.lit(local_date(as_of, zone).isoformat())
    # A receipt is an occasion of its own; its link names it.
    parts = [
        messaging.build_outbox(rows, kind, templates, F.col("url") if rows is receipts else today, as_of)
        for kind, rows in audiences
    ]
    return reduce(DataFrame.unionByName, parts)


def greeting_messages(
    spark: SparkSession, tables_dir: str, staff: DataFrame, as_of=AS_OF, zone: str = ZONE, country: str = "RU",
    seed: str = "greetings",
) -> DataFrame:
    """Outbox rows of all greetings due on one local day to subscribers and staff."""
    t = Tables(prepare(spark), tables_dir)
    greeted = messaging.greetings(t.users, t.names, staff, as_of, zone, country, seed)
    day = F.lit(local_date(as_of, zone).isoformat())
    return messaging.build_outbox(greeted, F.col("kind"), messaging.templates_frame(spark), day, as_of)
