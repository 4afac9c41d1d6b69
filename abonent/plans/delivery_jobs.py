"""Jobs that hand work to gateways, administrators and routers.

Each reads the landed tables, writes under ``out_dir`` and can run again:
messages are appended once per occasion, lists and tables become a new version.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from abonent.functions.timebands import instant, local_date, within, within_inclusive
from abonent.operators import billing, maintenance, messaging, network, payments, tickets
from abonent.plans import messaging_jobs, network_jobs
from abonent.plans.defaults import AS_OF, ZONE
from abonent.plans.outputs import append_output, read_output, write_router_list, write_version
from abonent.session import prepare
from abonent.sources.tables import Tables, latest_version

# How far back each notice looks by default; greetings look at the day instead.
NOTICE_WINDOWS = {
    "login": timedelta(seconds=15), "boost": timedelta(minutes=1), "discount": timedelta(minutes=1),
    "receipt": timedelta(seconds=30), "staff_login": timedelta(seconds=15),
}
ALERT_KINDS = ("new", "ageing", "replies", "outage")


def notice_audience(t: Tables, kind: str, as_of=AS_OF, zone: str = ZONE, window: timedelta | None = None) -> DataFrame:
    """Who gets a notice or greeting of one kind, with its ``occasion``: the latest event, or the local day."""
    window = window or NOTICE_WINDOWS.get(kind)
    if kind == "login":
        logins = network.allowed_logins(t.logs_auth_cabinet).filter(within("auth_date", as_of, window))
        last = logins.groupBy(network.login_key("login").alias("_key")).agg(F.max("auth_date").alias("_at"))
        subs = t.users.select("sms_tel", network.login_key("user").alias("_key"))
        latest = subs.join(last, "_key").groupBy("sms_tel").agg(F.max("_at").alias("occasion"))
        return network.subscriber_logins(t.users, t.logs_auth_cabinet, as_of, window).join(latest, "sms_tel")
    if kind == "boost":
        started = t.bugh_uslugi_stat.filter(
            (F.col("usluga") == network.BOOST) & within_inclusive("date_start", as_of, window)
        ).groupBy("uid").agg(F.max("date_start").alias("occasion"))
        return network.boost_notices(t.users, t.bugh_uslugi_stat, as_of, window).join(started, "uid")
    if kind == "discount":
        changed = billing.discount_removal_changes(t.logs.filter(within("date", as_of, window))).groupBy("uid").agg(
            F.max("date").alias("occasion")
        )
        return billing.discount_removals(t.users, t.logs, as_of, window, zone).join(changed, "uid")
    if kind == "receipt":
        return payments.receipt_notices(t.receipts, as_of, window).select(
            F.col("user_id").alias("uid"), F.col("phone").alias("sms_tel"), "url", F.col("int_id").alias("occasion")
        )
    if kind == "staff_login":
        last = network.allowed_logins(t.logs_auth_admin).filter(within("auth_date", as_of, window)).groupBy("stuffid").agg(
            F.max("auth_date").alias("occasion")
        )
        return network.staff_logins(t.stuff_personal, t.logs_auth_admin, as_of, window).join(last, "stuffid").select(
            F.col("phone_mob").alias("sms_tel"), "occasion"
        )
    if kind == "birthday":
        rows = messaging.birthday_audience(t.users, as_of, zone)
    elif kind == "new_year":
        rows = messaging.new_year_audience(t.users, as_of, zone)
    elif kind == "womens_day":
        rows = messaging.womens_day_audience(t.users, t.names, as_of, zone)
    elif kind == "staff_birthday":
        rows = messaging.staff_birthday_audience(t.stuff_personal, as_of, zone).withColumnRenamed("phone_mob", "sms_tel")
    else:
        raise ValueError(f"unknown notice kind: {kind}")
    return rows.withColumn("occasion", F.lit(local_date(as_of, zone).isoformat()))


def run_notices(
    spark: SparkSession, tables_dir: str, out_dir: str, kind: str, as_of=AS_OF, zone: str = ZONE,
    window: timedelta | None = None,
) -> DataFrame:
    """Append one outbox message per recipient and occasion; overlapping runs send nothing twice."""
    audience = notice_audience(Tables(prepare(spark), tables_dir), kind, as_of, zone, window)
    rows = messaging.build_outbox(audience, kind, messaging.templates_frame(spark), F.col("occasion"), as_of)
    return append_output(spark, out_dir, "outbox", rows, ["message_key"])


def run_greetings(
    spark: SparkSession, tables_dir: str, out_dir: str, staff: DataFrame, as_of=AS_OF, zone: str = ZONE,
    country: str = "RU",
) -> DataFrame:
    """Append every greeting of the local day to the outbox; a second run on that day adds none."""
    rows = messaging_jobs.greeting_messages(spark, tables_dir, staff, as_of, zone, country)
    return append_output(spark, out_dir, "outbox", rows, ["message_key"])


def run_delivery_log(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Append one log row per gateway reply to a message of ``out_dir/outbox``, unless the landed log has it."""
    t = Tables(prepare(spark), tables_dir)
    outbox = read_output(spark, out_dir, "outbox")
    if outbox is None:
        raise ValueError("no outbox under " + out_dir)
    rows = maintenance.new_rows(t.sms_logs, messaging.delivery_log(outbox, t.gateway_replies), ["sms_id"])
    return append_output(spark, out_dir, "sms_logs", rows, ["sms_id"])


def run_resend_outcomes(spark: SparkSession, tables_dir: str, out_dir: str, as_of=AS_OF, hours: int = 16) -> str:
    """Write the next message log, in which only error texts change; returns its path.

    It holds the landed log and the rows of ``run_delivery_log`` that have
    not landed yet, with the outcomes of earlier resends.
    """
    t = Tables(prepare(spark), tables_dir)
    log, own = t.sms_logs, read_output(spark, out_dir, "sms_logs")
    if own is not None:
        log = log.unionByName(own.join(log.select("sms_id"), "sms_id", "left_anti"))
    newest = latest_version(spark, f"{out_dir}/message_log")
    if newest is not None:
        log = maintenance.apply_changes(log, spark.read.parquet(newest), ["sms_id"], ["sms_error_text"])
    outcomes = messaging.apply_retries(log, t.resend_replies, as_of, hours).select(
        "sms_id", F.col("new_error").alias("sms_error_text")
    )
    return write_version(
        spark, out_dir, "message_log", maintenance.apply_changes(log, outcomes, ["sms_id"], ["sms_error_text"])
    )


def run_receipt_status_refresh(spark: SparkSession, tables_dir: str, out_dir: str, as_of=AS_OF, days: int = 1) -> str:
    """Write the next receipts table with the states the fiscal service reported; returns its path."""
    t = Tables(prepare(spark), tables_dir)
    receipts = t.receipts
    newest = latest_version(spark, f"{out_dir}/receipts")
    if newest is not None:
        receipts = payments.newer_receipts(receipts, spark.read.parquet(newest))
    return write_version(
        spark, out_dir, "receipts", payments.apply_receipt_status(receipts, t.receipt_statuses, as_of, days)
    )


def run_stale_order_list(
    spark: SparkSession, tables_dir: str, out_dir: str, as_of=AS_OF, days: int = 3, any_payment: bool = False
) -> str:
    """Write the pages of stale orders that are to be reset; returns the path."""
    t = Tables(prepare(spark), tables_dir)
    rows = payments.stale_orders(t.payment_orders, t.addons_pay_api, as_of, days, any_payment)
    return write_version(spark, out_dir, "order_resets", rows)


def run_admin_alerts(
    spark: SparkSession, tables_dir: str, out_dir: str, as_of=AS_OF, kinds: tuple[str, ...] = ALERT_KINDS,
    role: int = 1,
) -> DataFrame:
    """Append a message to each administrator for each count above zero, once per evaluation time."""
    t = Tables(prepare(spark), tables_dir)
    counts = {
        "new": lambda: tickets.new_ticket_count(t.tickets_tickets, as_of, timedelta(minutes=60)),
        "ageing": lambda: tickets.ageing_ticket_count(t.tickets_tickets, as_of, timedelta(days=30), timedelta(days=2)),
        "replies": lambda: tickets.customer_reply_count(
            t.tickets_tickets, t.tickets_performers, t.tickets_messages, as_of),
        "outage": lambda: network.mass_outage(t.users, t.radacct, as_of),
    }
    alerts = spark.createDataFrame([], "kind string, count long")
    for kind in kinds:
        found = counts[kind]()
        alerts = alerts.unionByName(found.select(F.lit(kind).alias("kind"), F.col(found.columns[0]).alias("count")))
    addressed = messaging.admin_alerts(alerts, t.stuff_personal, role)
    rows = messaging.build_outbox(
        addressed, F.col("kind"), messaging.templates_frame(spark), F.lit(instant(as_of).isoformat()), as_of,
        phone="phone_mob",
    )
    return append_output(spark, out_dir, "outbox", rows, ["message_key"])


def run_router_removals(spark: SparkSession, tables_dir: str, out_dir: str, kind: str, as_of=AS_OF) -> str:
    """Write the items each router is to remove; returns the path.

    ``kind`` is ``boost_start`` or ``boost_end`` (sessions of subscribers
    whose boost changed), ``sessions`` or ``queues`` (all of them).
    """
    lists = {
        "boost_start": lambda: network_jobs.boost_start_resets(spark, tables_dir, as_of),
        "boost_end": lambda: network_jobs.boost_end_resets(spark, tables_dir, as_of),
        "sessions": lambda: network_jobs.session_flush(spark, tables_dir),
        "queues": lambda: network_jobs.queue_flush(spark, tables_dir),
    }
    return write_router_list(spark, out_dir, f"removals_{kind}", lists[kind](), ("item_id",))


def run_firewall_plan(spark: SparkSession, tables_dir: str, out_dir: str) -> str:
    """Write each managed router's firewall changes in the order they apply; returns the path."""
    t = Tables(prepare(spark), tables_dir)
    plan = network.firewall_plan(network.managed_routers(t.radnas), t.router_items, t.networks)
    return write_router_list(spark, out_dir, "firewall_plan", plan, ("tag", "step", "item_id", "attrs"))
