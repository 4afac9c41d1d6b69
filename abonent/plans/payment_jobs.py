"""Order, settlement and reconciliation jobs over a folder of landed tables.

The read-only functions return the job's result. The ``run_*`` functions
also write: new snapshots and appended rows go under an output folder,
never over the inputs, and appends skip keys already present so a re-run
with the same ``as_of`` adds nothing.
"""

from __future__ import annotations

from datetime import timedelta
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from abonent.functions.timebands import instant
from abonent.operators import billing, maintenance, messaging, payments
from abonent.plans.defaults import AS_OF, ZONE
from abonent.plans.outputs import append_output, read_output, write_version
from abonent.session import prepare
from abonent.sources.tables import Tables, conform, latest_version
from abonent.sources.schemas import SCHEMAS

ORDER_COLUMNS = (
    "provider", "id", "user_id", "user", "sms_tel", "order_id", "order_price", "amount_minor", "expires_at",
)


def _audience(t: Tables, kind: str, as_of, zone: str, days: int | None) -> DataFrame:
    return billing.reminder_audience(
        kind, t.users, t.packets, t.users_custom_fields, t.bugh_plategi_stat, t.bugh_uslugi_stat,
        as_of, zone, days,
    )


def reminder_orders(
    spark: SparkSession, tables_dir: str, kind: str = "payment", provider: str = "bank_a",
    as_of=AS_OF, zone: str = ZONE, days: int | None = None, orders: DataFrame | None = None,
) -> DataFrame:
    """New order requests for one reminder kind: dense ids, exact minor units, expiry.

    Subscribers that already have an order for this kind, provider and
    billing date in ``orders`` are skipped.
    """
    t = Tables(prepare(spark), tables_dir)
    current = orders if orders is not None else t.payment_orders
    audience = _audience(t, kind, as_of, zone, days)
    ahead = days if days is not None else billing.DEFAULT_DAYS[kind]
    today = instant(as_of).astimezone(ZoneInfo(zone)).date()
    period = (today + timedelta(days=-ahead if kind == "stop" else ahead)).isoformat()
    audience = payments.unordered(audience, current, provider, kind, period)
    return payments.order_requests(audience, current, provider, as_of, kind, zone, billing_date=period)


def payment_reminder_job(spark: SparkSession, tables_dir: str, provider: str = "bank_a") -> DataFrame:
    """Order requests of the payment reminder (billing day two days ahead)."""
    return reminder_orders(spark, tables_dir, "payment", provider).select(*ORDER_COLUMNS)


def block_warning_job(spark: SparkSession, tables_dir: str, provider: str = "bank_a") -> DataFrame:
    """Order requests of the block warning (blocked, billing day five days ahead)."""
    return reminder_orders(spark, tables_dir, "block", provider).select(*ORDER_COLUMNS)


def suspension_notice_job(spark: SparkSession, tables_dir: str, provider: str = "bank_a") -> DataFrame:
    """Order requests of the suspension notice (a day past billing day, fresh type-20 entry)."""
    return reminder_orders(spark, tables_dir, "stop", provider).select(*ORDER_COLUMNS)


def credit_reminder_job(spark: SparkSession, tables_dir: str, provider: str = "bank_a") -> DataFrame:
    """Order requests of the credit reminder (credit started on this day of month)."""
    return reminder_orders(spark, tables_dir, "credit", provider).select(*ORDER_COLUMNS)


def direct_payment_links(
    spark: SparkSession, tables_dir: str, kind: str = "payment", as_of=AS_OF, zone: str = ZONE,
    base_url: str = "https://pay.terminal.example/pay", service_id: str = "1000-01",
    whole_units: bool = False,
) -> DataFrame:
    """Payment links for a reminder audience on the route that needs no bank order."""
    t = Tables(prepare(spark), tables_dir)
    return payments.direct_payment_links(_audience(t, kind, as_of, zone, None), base_url, service_id, whole_units)


def latest_open_order(
    spark: SparkSession, tables_dir: str, as_of=AS_OF, window: timedelta = timedelta(seconds=10),
    zone: str = ZONE,
) -> DataFrame:
    """Per subscriber and provider, the newest order waiting for a bank id."""
    t = Tables(prepare(spark), tables_dir)
    return payments.latest_open_order(t.payment_orders, as_of, window, zone)


def order_registration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registration outcome of every order from the landed bank replies."""
    t = Tables(prepare(spark), tables_dir)
    return payments.order_registration(t.payment_orders, t.service_replies)


def pending_orders(spark: SparkSession, tables_dir: str, as_of=AS_OF, days: int = 3) -> DataFrame:
    """Registered orders within the horizon with no matching ledger payment."""
    t = Tables(prepare(spark), tables_dir)
    return payments.pending_orders(t.payment_orders, t.addons_pay_api, as_of, days)


def order_settlement(spark: SparkSession, tables_dir: str, as_of=AS_OF, days: int = 3) -> DataFrame:
    """Ledger rows for pending orders that the bank reports paid.

    These are the rows the job posts; ``run_order_settlement`` appends them,
    skipping any (category, misc_id) the ledger already holds.
    """
    t = Tables(prepare(spark), tables_dir)
    pending = payments.pending_orders(t.payment_orders, t.addons_pay_api, as_of, days)
    ledger_rows, _ = payments.settle_orders(pending, t.service_replies, as_of)
    return ledger_rows


def stale_orders(
    spark: SparkSession, tables_dir: str, as_of=AS_OF, days: int = 3, any_payment: bool = False
) -> DataFrame:
    """Old registered orders with no payment in their band, with the page to reset."""
    t = Tables(prepare(spark), tables_dir)
    return payments.stale_orders(t.payment_orders, t.addons_pay_api, as_of, days, any_payment)


def order_reconciliation(spark: SparkSession, tables_dir: str, as_of=AS_OF, days: int = 3) -> DataFrame:
    """Every recent order classed unregistered, settled, pending or stale."""
    t = Tables(prepare(spark), tables_dir)
    return payments.order_reconciliation(t.payment_orders, t.addons_pay_api, as_of, days)


def duplicate_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments posted twice or more under one bank id, with the excess amount."""
    t = Tables(prepare(spark), tables_dir)
    return payments.duplicate_postings(t.addons_pay_api)


def order_conversion(spark: SparkSession, tables_dir: str, as_of=AS_OF, days: int = 3, zone: str = ZONE) -> DataFrame:
    """Order funnel per provider and local day: created, registered, paid in time, stale."""
    t = Tables(prepare(spark), tables_dir)
    return payments.order_conversion(t.payment_orders, t.addons_pay_api, as_of, days, zone)


def order_table_update(
    spark: SparkSession, tables_dir: str, as_of=AS_OF, days: int = 2, zone: str = ZONE, provider: str = "bank_a"
) -> DataFrame:
    """The next ``payment_orders`` table: bank ids from the replies, then today's payment reminders as new orders.

    Subscribers for whom it already holds an order from this very run get no second one.
    """
    t = Tables(prepare(spark), tables_dir)
    current = t.payment_orders
    audience = payments.not_ordered_at(_audience(t, "payment", as_of, zone, days), current, provider, as_of)
    requests = payments.order_requests(audience, current, provider, as_of, "payment", zone)
    return payments.next_orders(current, t.service_replies, requests)


def run_order_table_update(
    spark: SparkSession, tables_dir: str, out_dir: str, as_of=AS_OF, days: int = 2, zone: str = ZONE,
    provider: str = "bank_a",
) -> str:
    """Write the next orders table as a new version under ``out_dir``; returns its path.

    Today's payment reminders are requested first, unless they already are. The
    table holds the landed orders, those of the newest version that have not
    landed yet, and every request of ``run_reminder_orders``, whatever its kind,
    so that no reminder is ordered twice.
    """
    run_reminder_orders(spark, tables_dir, out_dir, "payment", provider, as_of, zone, days)
    t, key = Tables(spark, tables_dir), ["provider", "id"]
    orders = t.payment_orders
    newest = latest_version(spark, f"{out_dir}/payment_orders")
    if newest is not None:
        own = conform(spark.read.parquet(newest), SCHEMAS["payment_orders"])
        orders = orders.unionByName(own.join(orders.select(*key), key, "left_anti"))
    requests = read_output(spark, out_dir, "order_requests").join(orders.select(*key), key, "left_anti")
    return write_version(spark, out_dir, "payment_orders", payments.next_orders(orders, t.service_replies, requests))


def payment_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paid orders without their money in the ledger, wrong credits, and credits without an order."""
    t = Tables(prepare(spark), tables_dir)
    return payments.payment_audit(t.payment_orders, t.addons_pay_api, t.service_replies)


def missing_receipts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments whose fiscal receipt is missing, failed, unfinished or issued twice."""
    t = Tables(prepare(spark), tables_dir)
    return payments.missing_receipts(t.addons_pay_api, t.receipts)


def reminder_effect(spark: SparkSession, tables_dir: str, as_of=AS_OF, zone: str = ZONE, days: int = 3) -> DataFrame:
    """Per sending day, delivered payment reminders, those followed by a payment, and the money received."""
    t = Tables(prepare(spark), tables_dir)
    return payments.reminder_effect(t.sms_logs, t.addons_pay_api, as_of, zone, days)


# --- jobs that write ----------------------------------------------------------------

def run_reminder_orders(
    spark: SparkSession, tables_dir: str, out_dir: str, kind: str = "payment",
    provider: str = "bank_a", as_of=AS_OF, zone: str = ZONE, days: int | None = None,
) -> DataFrame:
    """Append this run's order requests to ``out_dir/order_requests``, once per key."""
    path = f"{out_dir}/order_requests"
    t = Tables(prepare(spark), tables_dir)
    existing = read_output(spark, out_dir, "order_requests")
    orders = t.payment_orders.withColumn("request_key", F.lit(None).cast("string"))
    if existing is not None:
        orders = orders.unionByName(
            existing.select(*[c for c in orders.columns if c in existing.columns]), allowMissingColumns=True
        )
    fresh = reminder_orders(spark, tables_dir, kind, provider, as_of, zone, days, orders)
    fresh.write.mode("append").parquet(path)
    return fresh


def post_to_ledger(
    spark: SparkSession, tables_dir: str, out_dir: str, rows: DataFrame, ledger: DataFrame,
    categories: list[tuple[int, str]], order_by: str,
) -> DataFrame:
    """Append ledger rows under ``out_dir``: ensure their categories, skip
    (category, misc_id) already posted (bonuses keep their own key check),
    and number the new rows after the current maximum ``record_id``."""
    wanted = spark.createDataFrame(categories, "category int, categoryname string")
    existing_cats = read_output(spark, out_dir, "addons_pay_api_category")
    if existing_cats is None:
        existing_cats = spark.createDataFrame([], "category int, categoryname string")
    maintenance.ensure_categories(existing_cats, wanted).write.mode("append").parquet(
        f"{out_dir}/addons_pay_api_category"
    )
    numbered = maintenance.with_new_ids(rows, ledger, "record_id", order_by)
    posted = numbered.select(
        *[F.col(c) if c in numbered.columns else F.lit(None).cast(t).alias(c)
          for c, t in ((f.name, f.dataType.simpleString()) for f in SCHEMAS["addons_pay_api"].fields)]
    )
    posted.write.mode("append").parquet(f"{out_dir}/addons_pay_api")
    return posted


def current_ledger(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """The landed ledger as it is now, together with the rows these jobs have posted under ``out_dir``."""
    landed, posted = Tables(spark, tables_dir).addons_pay_api, read_output(spark, out_dir, "addons_pay_api")
    if posted is None:
        return landed
    return landed.unionByName(conform(posted, SCHEMAS["addons_pay_api"]))


def run_order_settlement(
    spark: SparkSession, tables_dir: str, out_dir: str, as_of=AS_OF, days: int = 3
) -> tuple[DataFrame, DataFrame]:
    """Post paid orders to ``out_dir/addons_pay_api`` and write rejected orders.

    Categories 1 and 2 are ensured first; ledger rows get new ``record_id``
    values after the current maximum; (category, misc_id) already present is
    skipped, so a re-run adds nothing.
    """
    t = Tables(prepare(spark), tables_dir)
    ledger = current_ledger(spark, tables_dir, out_dir)
    pending = payments.pending_orders(t.payment_orders, ledger, as_of, days)
    ledger_rows, rejected = payments.settle_orders(pending, t.service_replies, as_of)
    fresh = maintenance.new_rows(ledger, ledger_rows, ["category", "misc_id"])
    categories = [(v["category"], v["categoryname"]) for v in payments.PROVIDERS.values()]
    posted = post_to_ledger(spark, tables_dir, out_dir, fresh, ledger, categories, "misc_id")
    seen = read_output(spark, out_dir, "rejected_orders")
    if seen is not None:
        rejected = maintenance.new_rows(seen, rejected, ["provider", "id"])
    rejected.write.mode("append").parquet(f"{out_dir}/rejected_orders")
    return posted, rejected


def run_reminder_messages(
    spark: SparkSession, tables_dir: str, out_dir: str, kind: str = "payment", provider: str = "bank_a",
    gateway_replies: DataFrame | None = None, as_of=AS_OF,
) -> DataFrame:
    """After bank replies land: register this kind's orders, message only registered ones.

    Reads the order requests written by ``run_reminder_orders``, applies the
    registration replies in ``service_replies``, appends rejected orders with
    their reason, appends one outbox row per registered order (the payment
    link is the bank's form URL) keyed by message, and, when gateway replies
    are given, appends one delivery-log row per send attempt keyed by
    ``sms_id``. Every append skips keys already written.
    """
    t = Tables(prepare(spark), tables_dir)
    requests = read_output(spark, out_dir, "order_requests")
    if requests is None:
        raise ValueError("no order requests under " + out_dir)
    mine = requests.filter(
        (F.col("provider") == provider) & F.col("request_key").startswith(f"{kind}:{provider}:")
    )
    outcome = payments.order_registration(mine.select("provider", "id", "user_id"), t.service_replies)
    rejected = outcome.filter(F.col("status") == "rejected")
    append_output(spark, out_dir, "rejected_registrations", rejected, ["provider", "id"])

    registered = outcome.filter(F.col("status") == "registered").select("provider", "id", "ext_id", "form_url")
    audience = mine.join(registered, ["provider", "id"]).select(
        F.col("user_id").alias("uid"), "sms_tel", F.col("order_price").alias("amount"),
        F.col("form_url").alias("url"), "request_key",
    )
    templates = messaging.templates_frame(spark)
    outbox = messaging.build_outbox(audience, kind, templates, F.col("request_key"), as_of)
    append_output(spark, out_dir, "outbox", outbox, ["message_key"])
    if gateway_replies is not None:
        everything = spark.read.parquet(f"{out_dir}/outbox")
        append_output(spark, out_dir, "sms_logs", messaging.delivery_log(everything, gateway_replies), ["sms_id"])
    return outbox
