"""Payment orders, bank replies, ledger settlement, reconciliation and receipts.

Outside services are tables: a bank call becomes an order request that we
write and a reply row that lands in ``service_replies``. Providers differ
only in data (category, paid status code, reply field), kept in
``PROVIDERS``; one pipeline serves both.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from abonent.functions.text import has_text, json_object, strip_one_plus
from abonent.functions.timebands import (
    DEFAULT_ZONE, between, instant, local_ts, ts_lit, within, yymm,
)
from abonent.operators.ids import dense_ids, max_id
from abonent.operators.running import day_slot, earlier_max

# Per provider: ledger category, the status code meaning "paid", the reply
# field holding it, and whether orders carry a yyMM-prefixed order_id.
PROVIDERS = {
    "bank_a": {"category": 1, "paid_status": 2, "status_field": "orderStatus", "order_ref": True,
               "categoryname": "Bank A", "page_base": "https://pay.bank-a.example/form/"},
    "bank_b": {"category": 2, "paid_status": 0, "status_field": "status", "order_ref": False,
               "categoryname": "Bank B", "page_base": "https://pay.bank-b.example/form/"},
}
ORDER_EXPIRY = timedelta(days=3)
# URL-encoded name of the account parameter of the direct payment page.
ACCOUNT_PARAM = "%D0%9B_%D0%A1%D0%A7%D0%95%D0%A2"


def provider_category(col: Column | str = "provider") -> Column:
    c = F.col(col) if isinstance(col, str) else col
    expr = None
    for name, spec in PROVIDERS.items():
        expr = (F.when(c == name, F.lit(spec["category"])) if expr is None
                else expr.when(c == name, F.lit(spec["category"])))
    return expr


def _latest(replies: DataFrame, keys: list[str], payload: list[str]) -> DataFrame:
    """Latest reply per key by ``ts``, ties to the highest ``reply_id``.

    A partially aggregated max over a struct: no window, no per-key sort.
    """
    best = F.max(F.struct("ts", "reply_id", *payload)).alias("_r")
    return replies.groupBy(*keys).agg(best).select(
        *keys, *[F.col(f"_r.{c}").alias(c) for c in ["ts", "reply_id", *payload]]
    )


# --- order creation ----------------------------------------------------------

def order_requests(
    audience: DataFrame, orders: DataFrame, provider: str, as_of, kind: str = "payment",
    zone: str = DEFAULT_ZONE, billing_date: str | None = None,
) -> DataFrame:
    """One new order per audience row, with dense ids after the provider's maximum.

    ``request_key`` (kind, provider, uid, billing date) lets a re-run skip
    subscribers already ordered for the same billing date.
    """
    base = max_id(orders.filter(F.col("provider") == provider), "id")
    numbered = dense_ids(audience, "uid", base)
    spec = PROVIDERS[provider]
    period = billing_date or instant(as_of).date().isoformat()
    order_id = (F.concat(F.lit(yymm(as_of, zone)), F.col("id").cast("string"))
                if spec["order_ref"] else F.lit(None).cast("string"))
    expires = (ts_lit(instant(as_of) + ORDER_EXPIRY) if spec["order_ref"]
               else F.lit(None).cast("timestamp"))
    return numbered.select(
        F.lit(provider).alias("provider"),
        F.col("id").cast("long").alias("id"),
        F.col("uid").alias("user_id"),
        "user", "sms_tel",
        order_id.alias("order_id"),
        F.col("amount").cast("decimal(10,2)").alias("order_price"),
        (F.col("amount") * 100).cast("long").alias("amount_minor"),
        expires.alias("expires_at"),
        ts_lit(as_of).alias("order_time"),
        F.concat_ws(":", F.lit(kind), F.lit(provider), F.col("uid").cast("string"), F.lit(period))
        .alias("request_key"),
    )


def unordered(audience: DataFrame, orders: DataFrame, provider: str, kind: str, period: str) -> DataFrame:
    """Audience rows without an order for this kind, provider and billing date."""
    if "request_key" not in orders.columns:
        return audience
    keys = orders.select("request_key").filter(F.col("request_key").isNotNull())
    keyed = audience.withColumn(
        "request_key",
        F.concat_ws(":", F.lit(kind), F.lit(provider), F.col("uid").cast("string"), F.lit(period)),
    )
    return keyed.join(keys, "request_key", "left_anti").drop("request_key")


def latest_open_order(
    orders: DataFrame, as_of, window: timedelta = timedelta(seconds=10), zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Per (provider, subscriber), the newest order still waiting for a bank id."""
    open_ = orders.filter(F.col("ext_id").isNull() & within("order_time", as_of, window))
    newest = open_.groupBy("provider", "user_id").agg(
        F.max(F.struct("id", "order_id")).alias("_o")
    )
    ref = F.when(
        F.col("provider") == "bank_a",
        F.coalesce(F.col("_o.order_id"), F.concat(F.lit(yymm(as_of, zone)), F.col("_o.id").cast("string"))),
    ).otherwise(F.col("_o.id").cast("string"))
    return newest.select("provider", "user_id", F.col("_o.id").alias("id"), ref.alias("order_ref"))


# --- registration ------------------------------------------------------------

def order_registration(orders: DataFrame, replies: DataFrame) -> DataFrame:
    """Registration outcome of every order: registered, rejected or no_reply."""
    reg = replies.filter(F.col("kind") == "register").select(
        F.col("service").alias("provider"), F.col("ref"), "ts", "reply_id", "body", "transport_error"
    )
    latest = _latest(reg, ["provider", "ref"], ["body", "transport_error"])
    keyed = orders.select("provider", "id", "user_id").withColumn("ref", F.col("id").cast("string"))
    joined = keyed.join(latest, ["provider", "ref"], "left").withColumn(
        "_reply", json_object(F.col("body"), "orderId: string, formUrl: string, errorMessage: string")
    )
    # Only a non-empty JSON string is a bank id; a number or null is none.
    quoted = F.regexp_like(F.col("body"), F.lit(r'"orderId"\s*:\s*"'))
    order_id = F.col("_reply.orderId")
    has_reply = F.col("reply_id").isNotNull()
    registered = has_reply & F.coalesce(quoted & has_text(order_id), F.lit(False))
    status = F.when(~has_reply, F.lit("no_reply")).when(registered, F.lit("registered")).otherwise(
        F.lit("rejected")
    )
    reason = F.when(
        has_reply & ~registered,
        F.coalesce(F.col("transport_error"), F.col("_reply.errorMessage"), F.lit("no orderId")),
    )
    return joined.select(
        "provider", "id", "user_id", status.alias("status"),
        F.when(registered, order_id).alias("ext_id"),
        F.when(registered, F.col("_reply.formUrl")).alias("form_url"),
        reason.alias("reason"),
    )


def apply_registration(orders: DataFrame, registration: DataFrame) -> DataFrame:
    """Next ``payment_orders`` snapshot: registered orders without a bank id take it; a set one never changes."""
    ids = registration.filter(F.col("status") == "registered").select(
        "provider", "id", F.col("ext_id").alias("_new_ext")
    )
    return orders.join(ids, ["provider", "id"], "left").withColumn(
        "ext_id", F.coalesce("ext_id", "_new_ext")
    ).select(*orders.columns)


def next_orders(orders: DataFrame, replies: DataFrame, requests: DataFrame) -> DataFrame:
    """The next ``payment_orders`` table: bank ids from the landed replies, then the new order requests."""
    columns = ["id", "provider", "user_id", "order_id", "ext_id", "order_time", "order_price"]
    known = apply_registration(orders, order_registration(orders, replies)).select(*columns)
    return known.unionByName(requests.withColumn("ext_id", F.lit(None).cast("string")).select(*columns))


def not_ordered_at(audience: DataFrame, orders: DataFrame, provider: str, as_of) -> DataFrame:
    """Audience rows for which ``orders`` holds no order of this provider from the run at ``as_of``."""
    done = orders.filter((F.col("provider") == provider) & (F.col("order_time") == ts_lit(as_of)))
    return audience.join(done.select(F.col("user_id").alias("uid")), "uid", "left_anti")


def direct_payment_links(
    audience: DataFrame, base_url: str, service_id: str, whole_units: bool = False
) -> DataFrame:
    """Payment links that need no bank order: service, account and amount in the URL."""
    amount = F.col("amount")
    minor = (F.floor(amount) * 100 if whole_units else amount * 100).cast("long")
    return audience.withColumn("amount_minor", minor).select(
        "uid", "user", "sms_tel", "amount", "amount_minor", payment_link(base_url, service_id).alias("url")
    )


def payment_link(base_url: str, service_id: str) -> Column:
    """Direct payment page link from the ``user`` and ``amount_minor`` columns."""
    return F.concat(
        F.lit(f"{base_url}?lite-version=true&service={service_id}&{ACCOUNT_PARAM}="),
        F.col("user"), F.lit("&amount="), F.col("amount_minor").cast("string"),
    )


# --- settlement ----------------------------------------------------------------

def _ledger_keys(ledger: DataFrame, cond: Column) -> DataFrame:
    return ledger.filter(cond).select(F.col("misc_id").alias("ext_id"), "category").distinct()


def pending_orders(orders: DataFrame, ledger: DataFrame, as_of, days: int = 3) -> DataFrame:
    """Orders registered within the horizon with no matching ledger payment."""
    w = timedelta(days=days)
    recent = orders.filter(F.col("ext_id").isNotNull() & within("order_time", as_of, w)).withColumn(
        "category", provider_category()
    )
    paid = _ledger_keys(ledger, within("creation_time", as_of, w))
    return recent.join(paid, ["ext_id", "category"], "left_anti").select(
        "provider", "id", "user_id", "ext_id", "order_price"
    )


def _paid_code(provider: Column, body: Column) -> Column:
    """The integer status the provider's reply holds, or NULL when unreadable."""
    parsed = json_object(body, "orderStatus: int, status: int")
    expr = None
    for name, spec in PROVIDERS.items():
        field = spec["status_field"]
        # Only a bare JSON integer counts; "n/a", 2.5 or "2" do not.
        is_int = F.regexp_like(body, F.lit(r'"' + field + r'"\s*:\s*-?[0-9]+\s*[,}]'))
        value = F.when(is_int, parsed[field])
        expr = F.when(provider == name, value) if expr is None else expr.when(provider == name, value)
    return expr


def _paid_status(provider: Column) -> Column:
    expr = None
    for name, spec in PROVIDERS.items():
        v = F.lit(spec["paid_status"])
        expr = F.when(provider == name, v) if expr is None else expr.when(provider == name, v)
    return expr


def order_statuses(pending: DataFrame, replies: DataFrame, as_of) -> DataFrame:
    """Pending orders with their latest status reply and its reading."""
    stat = replies.filter((F.col("kind") == "status") & (F.col("ts") <= ts_lit(as_of))).select(
        F.col("service").alias("provider"), F.col("ref").alias("ext_id"), "ts", "reply_id", "body",
        "transport_error",
    )
    # Replies of settled orders drop out in the join, before the latest ones are picked.
    latest = F.max(F.struct("ts", "reply_id", "body", "transport_error")).alias("_r")
    joined = pending.join(stat, ["provider", "ext_id"]).groupBy(*pending.columns).agg(latest).select(
        *pending.columns, "_r.*"
    )
    code = F.when(F.col("transport_error").isNull(), _paid_code(F.col("provider"), F.col("body")))
    return joined.withColumn("status_code", code).withColumn(
        "outcome",
        F.when(F.col("status_code").isNull(), F.lit("rejected"))
        .when(F.col("status_code") == _paid_status(F.col("provider")), F.lit("paid"))
        .otherwise(F.lit("unpaid")),
    )


def settle_orders(pending: DataFrame, replies: DataFrame, as_of) -> tuple[DataFrame, DataFrame]:
    """Ledger rows for orders the bank reports paid, and the rejected orders.

    The amount is the order's. Orders sharing a bank id post once, from the
    lower order id.
    """
    judged = order_statuses(pending, replies, as_of)
    paid = judged.filter(F.col("outcome") == "paid").withColumn("category", provider_category())
    first = paid.groupBy("category", "ext_id").agg(
        F.min(F.struct("id", "user_id", "order_price")).alias("_o")
    )
    now = ts_lit(as_of)
    ledger_rows = first.select(
        F.col("ext_id").alias("misc_id"),
        F.col("category").cast("int").alias("category"),
        F.col("_o.user_id").alias("user_ref"),
        F.col("_o.order_price").alias("amount"),
        now.alias("creation_time"),
        now.alias("update_time"),
        F.concat(F.lit("Оплата заказа "), F.col("ext_id")).alias("comment"),
    )
    rejected = judged.filter(F.col("outcome") == "rejected").select(
        "provider", "id", "user_id", "ext_id",
        F.coalesce(F.col("transport_error"), F.lit("unreadable status")).alias("reason"),
    )
    return ledger_rows, rejected


def payment_audit(orders: DataFrame, ledger: DataFrame, replies: DataFrame) -> DataFrame:
    """Money the banks report paid that was not credited, went to the wrong subscriber or amount, or has no order.

    Orders that share a bank id are one, described by the lowest. ``gap`` is
    what the ledger lacks; it is negative for credits without an order.
    """
    key = ["provider", "ext_id"]
    ordered = orders.filter(F.col("ext_id").isNotNull()).groupBy(*key).agg(
        F.min(F.struct("id", "user_id", "order_price")).alias("_o")
    ).select(*key, "_o.*")
    status = replies.filter((F.col("kind") == "status") & F.col("transport_error").isNull())
    paid = status.filter(_paid_code(F.col("service"), F.col("body")) == _paid_status(F.col("service"))).select(
        F.col("service").alias("provider"), F.col("ref").alias("ext_id")
    ).distinct().withColumn("_paid", F.lit(True))
    bank = None
    for name, spec in PROVIDERS.items():
        is_it = F.col("category") == spec["category"]
        bank = F.when(is_it, F.lit(name)) if bank is None else bank.when(is_it, F.lit(name))
    credits = ledger.withColumn("provider", bank).filter(F.col("provider").isNotNull()).select(
        "provider", F.col("misc_id").alias("ext_id"), "record_id", "user_ref", F.coalesce("amount", F.lit(0)).alias("_amount")
    )
    # Credits collapse per bank id; their lowest and highest subscriber tell whether another one got any.
    credited = credits.filter(F.col("ext_id").isNotNull()).groupBy(*key).agg(
        F.sum("_amount").alias("_sum"), F.min("user_ref").alias("_least"), F.max("user_ref").alias("_most"),
        F.bool_or(F.col("user_ref").isNull()).alias("_nobody"),
    )
    gap = F.col("order_price") - F.coalesce(F.col("_sum"), F.lit(0))
    other = F.col("_nobody") | (F.col("_least") != F.col("user_id")) | (F.col("_most") != F.col("user_id"))
    problem = F.when(F.col("_sum").isNull(), F.when(F.col("_paid"), F.lit("not_credited"))).when(
        other, F.lit("other_subscriber")
    ).when(gap != 0, F.lit("amount"))
    columns = ["source", "provider", "id", "user_id", "ext_id", "problem", "gap"]
    found = ordered.join(credited, key, "left").join(paid, key, "left").select(
        F.lit("order").alias("source"), *key, "id", "user_id", problem.alias("problem"), gap.cast("decimal(38,2)").alias("gap")
    ).filter(F.col("problem").isNotNull())
    # Credits without a bank id match no order and skip the join.
    strays = credits.filter(F.col("ext_id").isNotNull()).join(ordered, key, "left_anti").unionByName(
        credits.filter(F.col("ext_id").isNull())
    ).select(
        F.lit("ledger").alias("source"), *key, F.col("record_id").alias("id"), F.col("user_ref").alias("user_id"),
        F.lit("no_order").alias("problem"), (-F.col("_amount")).cast("decimal(38,2)").alias("gap"),
    )
    return found.unionByName(strays).select(*columns)


def stale_orders(
    orders: DataFrame, ledger: DataFrame, as_of, days: int = 3, any_payment: bool = False,
    page_base: dict[str, str] | None = None,
) -> DataFrame:
    """Old registered orders with no payment in their band, with the page to reset."""
    far, near = timedelta(days=3 * days), timedelta(days=days)
    band = between("order_time", as_of, far, near)
    old = orders.filter(F.col("ext_id").isNotNull() & band).withColumn("category", provider_category())
    paid_cond = F.lit(True) if any_payment else between("creation_time", as_of, far, near)
    paid = _ledger_keys(ledger, paid_cond)
    bases = page_base or {k: v["page_base"] for k, v in PROVIDERS.items()}
    base_expr = None
    for name, url in bases.items():
        base_expr = (F.when(F.col("provider") == name, F.lit(url)) if base_expr is None
                     else base_expr.when(F.col("provider") == name, F.lit(url)))
    return old.join(paid, ["ext_id", "category"], "left_anti").select(
        "provider", "id", "ext_id", F.concat(base_expr, F.col("ext_id")).alias("url")
    )


def order_reconciliation(orders: DataFrame, ledger: DataFrame, as_of, days: int = 3) -> DataFrame:
    """Every recent order classed unregistered, settled, pending or stale, with its postings.

    Postings are aggregated per (category, misc_id) before the join, so a
    key posted many times is one row on the join side.
    """
    now = instant(as_of)
    recent = orders.filter(
        (F.col("order_time") > ts_lit(now - timedelta(days=3 * days))) & (F.col("order_time") <= ts_lit(now))
    ).withColumn("category", provider_category())
    wanted = recent.filter(F.col("ext_id").isNotNull()).select(F.col("ext_id").alias("misc_id"), "category")
    postings = ledger.filter(F.col("creation_time") <= ts_lit(now)).join(
        wanted, ["misc_id", "category"], "left_semi"
    ).groupBy(F.col("category"), F.col("misc_id").alias("ext_id")).agg(
        F.count(F.lit(1)).alias("postings"), F.sum("amount").alias("paid_amount")
    )
    # Unregistered orders have no postings and skip the join, so their NULL ids
    # never gather in one shuffle partition.
    registered = recent.filter(F.col("ext_id").isNotNull()).join(postings, ["category", "ext_id"], "left")
    unregistered = recent.filter(F.col("ext_id").isNull()).withColumn(
        "postings", F.lit(None).cast("long")
    ).withColumn("paid_amount", F.lit(None).cast("decimal(20,2)"))
    joined = registered.unionByName(unregistered)
    n = F.coalesce(F.col("postings"), F.lit(0)).cast("long")
    state = (
        F.when(F.col("ext_id").isNull(), F.lit("unregistered"))
        .when(n > 0, F.lit("settled"))
        .when(F.col("order_time") > ts_lit(now - timedelta(days=days)), F.lit("pending"))
        .otherwise(F.lit("stale"))
    )
    return joined.select(
        "provider", "id", "user_id", "ext_id", state.alias("state"), n.alias("postings"),
        F.col("paid_amount").cast("decimal(20,2)").alias("paid_amount"),
    )


def duplicate_postings(ledger: DataFrame) -> DataFrame:
    """Payments posted more than once under one (category, misc_id), with the excess.

    The first posting (lowest ``record_id``) is the real one; every later one
    is excess to refund or reverse. Bonuses (empty ``misc_id``) and rows
    without an id are not payments of one order and are left out.
    """
    paid = ledger.filter(F.col("misc_id").isNotNull() & (F.col("misc_id") != "") & (F.col("category") >= 0))
    grouped = paid.groupBy("category", "misc_id").agg(
        F.count(F.lit(1)).alias("postings"),
        F.sum("amount").alias("total_amount"),
        F.min(F.struct("record_id", "amount", "user_ref")).alias("_first"),
    )
    return grouped.filter(F.col("postings") > 1).select(
        "category", "misc_id", F.col("_first.user_ref").alias("user_ref"), "postings",
        F.col("_first.record_id").alias("first_record_id"),
        F.col("total_amount").cast("decimal(20,2)").alias("total_amount"),
        (F.col("total_amount") - F.col("_first.amount")).cast("decimal(20,2)").alias("excess_amount"),
    )


def order_conversion(
    orders: DataFrame, ledger: DataFrame, as_of, days: int = 3, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Per provider and local order day: orders created, registered at the bank,
    paid within ``days`` of the order, and registered but unpaid past ``days`` (stale).

    A payment is a ledger row with the provider's category, ``misc_id`` equal
    to the bank id and ``order_time < creation_time <= order_time + days``.
    Only registered orders enter the join, so unregistered ones (NULL bank
    id) never crowd one shuffle partition.
    """
    now = ts_lit(as_of)
    placed = orders.filter(F.col("order_time") <= now).withColumn("category", provider_category())
    registered = placed.filter(F.col("ext_id").isNotNull())
    posts = ledger.filter(F.col("creation_time") <= now).select(
        F.col("misc_id").alias("_misc"), F.col("category").alias("_cat"), "creation_time"
    )
    band = (
        (F.col("ext_id") == F.col("_misc")) & (F.col("category") == F.col("_cat"))
        & (F.col("creation_time") > F.col("order_time"))
        & (F.col("creation_time") <= F.col("order_time") + F.expr(f"INTERVAL {days} DAYS"))
    )
    paid = registered.join(posts, band, "left_semi").select("provider", "id", F.lit(True).alias("_paid"))
    flagged = placed.join(paid, ["provider", "id"], "left")
    is_paid = F.coalesce(F.col("_paid"), F.lit(False))
    stale = F.col("ext_id").isNotNull() & ~is_paid & (F.col("order_time") <= ts_lit(instant(as_of) - timedelta(days=days)))
    day = F.to_date(local_ts("order_time", zone))
    return flagged.groupBy("provider", day.alias("day")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count(F.col("ext_id")).alias("registered"),
        F.count(F.when(is_paid, F.lit(1))).alias("paid"),
        F.count(F.when(stale, F.lit(1))).alias("stale"),
        F.sum(F.when(is_paid, F.col("order_price"))).cast("decimal(20,2)").alias("paid_amount"),
    )


# --- fiscal receipts -------------------------------------------------------------

RECEIPT_COLUMNS = ("user_id", "int_id", "ext_id", "contact", "state", "error", "update_time")

def pending_receipts(receipts: DataFrame, as_of, days: int = 1) -> DataFrame:
    """Receipts updated in the look-back that are not final yet (NULL state excluded)."""
    return receipts.filter(
        within("update_time", as_of, timedelta(days=days))
        & F.col("ext_id").isNotNull()
        & F.col("state").isNotNull()
        & ~F.col("state").isin("done", "error")
    )


def apply_receipt_status(
    receipts: DataFrame, statuses: DataFrame, as_of, days: int = 1
) -> DataFrame:
    """Next receipts table: pending receipts take their latest reported state and error.

    Ties on ``ts`` go to the greatest state. ``update_time`` becomes ``as_of``
    only where a value changed; every other row passes through untouched and
    never enters the join, so receipts without a service id cannot crowd one
    shuffle partition.
    """
    latest = statuses.filter(F.col("ts") <= ts_lit(as_of)).groupBy("ext_id").agg(
        F.max(F.struct("ts", "state", "error_description")).alias("_s")
    )
    is_pending = (
        within("update_time", as_of, timedelta(days=days))
        & F.col("ext_id").isNotNull()
        & F.col("state").isNotNull()
        & ~F.col("state").isin("done", "error")
    )
    flagged = receipts.withColumn("_pending", F.coalesce(is_pending, F.lit(False)))
    others = flagged.filter(~F.col("_pending")).select(*RECEIPT_COLUMNS)
    joined = flagged.filter(F.col("_pending")).join(latest, "ext_id", "left")
    take = F.col("_s").isNotNull()
    changed = take & (
        ~F.col("state").eqNullSafe(F.col("_s.state")) | ~F.col("error").eqNullSafe(F.col("_s.error_description"))
    )
    updated = joined.select(
        "user_id", "int_id", "ext_id", "contact",
        F.when(take, F.col("_s.state")).otherwise(F.col("state")).alias("state"),
        F.when(take, F.col("_s.error_description")).otherwise(F.col("error")).alias("error"),
        F.when(changed, ts_lit(as_of)).otherwise(F.col("update_time")).alias("update_time"),
    )
    return others.unionByName(updated)


def newer_receipts(landed: DataFrame, own: DataFrame) -> DataFrame:
    """The landed receipts, with state and error from ``own`` where that row was updated later."""
    latest = own.filter(F.col("ext_id").isNotNull()).groupBy("ext_id").agg(
        F.max(F.struct("update_time", "state", "error")).alias("_o")
    )
    keyed = landed.filter(F.col("ext_id").isNotNull()).join(latest, "ext_id", "left")
    later = F.coalesce(F.col("_o.update_time") > F.col("update_time"), F.lit(False))
    merged = keyed.select(*[
        F.when(later, F.col(f"_o.{c}")).otherwise(F.col(c)).alias(c) if c in ("state", "error", "update_time")
        else F.col(c) for c in RECEIPT_COLUMNS
    ])
    return merged.unionByName(landed.filter(F.col("ext_id").isNull()).select(*RECEIPT_COLUMNS))


def receipt_link(link_base: str) -> Column:
    """Receipt page link: id is the service's ext_id, external_id our int_id."""
    return F.concat(
        F.lit(link_base + "receipts?id="), F.col("ext_id"), F.lit("&external_id="), F.col("int_id")
    )


def receipt_notices(
    receipts: DataFrame, as_of, window: timedelta = timedelta(seconds=30),
    link_base: str = "https://receipts.example/",
) -> DataFrame:
    """Receipts that just became done, with the phone and the receipt link."""
    done = receipts.filter(
        (F.col("state") == "done") & has_text("contact") & within("update_time", as_of, window)
    )
    return done.select(
        "user_id", "int_id", "ext_id", strip_one_plus("contact").alias("phone"),
        receipt_link(link_base).alias("url"),
    )


def missing_receipts(ledger: DataFrame, receipts: DataFrame) -> DataFrame:
    """Payments whose fiscal receipt is missing, failed, unfinished or issued twice; bonuses need none."""
    done = F.col("state") == "done"
    issued = receipts.groupBy(F.col("int_id").alias("_ref")).agg(
        F.count_distinct(F.when(done, F.col("ext_id"))).alias("_done"),
        F.coalesce(F.bool_or(done), F.lit(False)).alias("_any"),
        F.bool_and(F.coalesce(F.col("state") == "error", F.lit(False))).alias("_failed"),
    )
    problem = (
        F.when(F.col("_done") > 1, "repeated").when(F.col("_any"), None).when(F.col("_any").isNull(), "missing")
        .when(F.col("_failed"), "failed").otherwise("unfinished")
    )
    paid = ledger.filter((F.col("category") > 0) & (F.col("amount") > 0))
    judged = paid.withColumn("_ref", F.col("record_id").cast("string")).join(issued, "_ref", "left")
    return judged.withColumn("problem", problem).filter(F.col("problem").isNotNull()).select(
        "record_id", "user_ref", "category", "amount", "creation_time", "problem"
    )


def reminder_effect(
    sms_logs: DataFrame, ledger: DataFrame, as_of, zone: str = DEFAULT_ZONE, days: int = 3
) -> DataFrame:
    """Per local day, delivered payment reminders, those followed by a payment within ``days``, and its money.

    A payment posted twice counts once, and each payment belongs to the
    latest reminder before it.
    """
    sent = sms_logs.filter(
        F.col("uid").isNotNull() & F.col("sms_text").contains("https://pay.") & ~has_text("sms_error_text")
        & (F.col("sms_send_datetime") <= ts_lit(as_of))
    ).select("uid", F.col("sms_send_datetime").alias("_at"), "sms_id")
    posted = ledger.filter((F.col("category") > 0) & (F.col("creation_time") <= ts_lit(as_of)))
    row = F.struct("creation_time", "record_id", "user_ref", "amount")
    banked = posted.filter(has_text("misc_id")).groupBy("category", "misc_id").agg(F.min(row).alias("_p"))
    payments = banked.select("_p.*").unionByName(
        posted.filter(~has_text("misc_id")).select("creation_time", "record_id", "user_ref", "amount")
    )
    events = sent.withColumn("_paid", F.lit(0)).unionByName(
        payments.filter(F.col("user_ref").isNotNull()).select(
            F.col("user_ref").alias("uid"), F.col("creation_time").alias("_at"), "amount", F.lit(1).alias("_paid")
        ), allowMissingColumns=True,
    )
    reminder = F.when(F.col("_paid") == 0, F.struct("_at", "sms_id"))
    matched = earlier_max(events, ["uid"], ["_at", "_paid"], reminder, day_slot("_at"), "_last").filter(
        (F.col("_paid") == 1) & (F.col("_at") < F.col("_last._at") + F.make_dt_interval(F.lit(days)))
    )
    received = matched.groupBy(F.col("_last.sms_id").alias("sms_id")).agg(F.sum("amount").alias("_amount"), F.lit(1).alias("_hit"))
    day = F.to_date(local_ts("_at", zone)).alias("day")
    return sent.join(received, "sms_id", "left").groupBy(day).agg(
        F.count(F.lit(1)).alias("reminders"), F.count("_hit").alias("paid"),
        F.coalesce(F.sum("_amount"), F.lit(0)).cast("decimal(38,2)").alias("amount"),
    )
