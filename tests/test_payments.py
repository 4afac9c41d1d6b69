"""Orders, registration, settlement, expiry, reconciliation and receipts."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from abonent.operators import maintenance, payments
from abonent.operators.ids import dense_ids
from tests.fixtures import frame, ts

AS_OF = ts("2024-01-31 00:00:00")


def _order(id_, provider="bank_a", user_id=1, ext_id=None, hours_ago=1, price="19.99", order_id=None):
    from datetime import timedelta

    return dict(id=id_, provider=provider, user_id=user_id, order_id=order_id, ext_id=ext_id,
                order_time=AS_OF - timedelta(hours=hours_ago), order_price=Decimal(price))


def _ledger(record_id, misc_id, category, hours_ago, amount="19.99"):
    from datetime import timedelta

    return dict(record_id=record_id, misc_id=misc_id, category=category, user_ref=1,
                amount=Decimal(amount), creation_time=AS_OF - timedelta(hours=hours_ago))


def test_dense_ids_follow_uid_order_across_partitions(spark):
    df = spark.range(0, 1000).select((F.col("id") * 7 + 3).alias("uid")).repartition(13)
    numbered = dense_ids(df, "uid", 41, partitions=5).collect()
    by_uid = sorted((r["uid"], r["id"]) for r in numbered)
    assert [i for _, i in by_uid] == list(range(42, 1042))


def test_order_requests_minor_units_and_order_id(spark):
    audience = spark.createDataFrame(
        [(5, "u5", "7005", Decimal("19.99")), (2, "u2", "7002", Decimal("100.10"))],
        "uid bigint, user string, sms_tel string, amount decimal(38,2)",
    )
    orders = frame(spark, "payment_orders", [_order(41), _order(99, provider="bank_b")])
    out = {r["user_id"]: r for r in payments.order_requests(audience, orders, "bank_a", AS_OF, zone="UTC").collect()}
    assert out[2]["id"] == 42 and out[5]["id"] == 43
    assert out[5]["amount_minor"] == 1999 and out[2]["amount_minor"] == 10010
    assert out[2]["order_id"] == "240142"
    assert out[5]["expires_at"].strftime("%Y-%m-%d") == "2024-02-03"
    b = payments.order_requests(audience, orders, "bank_b", AS_OF, zone="UTC").collect()
    assert sorted(r["id"] for r in b) == [100, 101] and all(r["order_id"] is None for r in b)


def test_rerun_skips_ordered_subscribers(spark):
    audience = spark.createDataFrame([(5, "u5", "7005", Decimal("1.00"))], "uid bigint, user string, sms_tel string, amount decimal(38,2)")
    orders = frame(spark, "payment_orders", [_order(1)])
    first = payments.order_requests(audience, orders, "bank_a", AS_OF, "payment", "UTC", "2")
    written = orders.withColumn("request_key", F.lit(None).cast("string")).unionByName(
        first.select("id", "provider", "user_id", "order_id", F.lit(None).cast("string").alias("ext_id"),
                     F.lit(None).cast("timestamp").alias("order_time"), "order_price", "request_key")
    )
    again = payments.unordered(audience, written, "bank_a", "payment", "2")
    assert again.count() == 0


def test_registration_outcomes(spark):
    orders = frame(spark, "payment_orders", [_order(i) for i in (1, 2, 3, 4, 5)])
    replies = frame(spark, "service_replies", [
        dict(reply_id=1, service="bank_a", kind="register", ref="1", body='{"orderId":"abc","formUrl":"https://f/abc"}', ts=ts("2024-01-30 10:00:00")),
        dict(reply_id=2, service="bank_a", kind="register", ref="2", body='{"errorCode":"1","errorMessage":"dup"}', ts=ts("2024-01-30 10:00:00")),
        dict(reply_id=3, service="bank_a", kind="register", ref="3", body=None, transport_error="timeout", ts=ts("2024-01-30 10:00:00")),
        # made up for the test: a truncated body and an error page
        dict(reply_id=4, service="bank_a", kind="register", ref="4", body='{"orderId":"x', ts=ts("2024-01-30 10:00:00")),
        dict(reply_id=5, service="bank_a", kind="register", ref="1", body="<html>502</html>", ts=ts("2024-01-29 10:00:00")),
    ])
    out = {r["id"]: r for r in payments.order_registration(orders, replies).collect()}
    assert (out[1]["status"], out[1]["ext_id"], out[1]["form_url"]) == ("registered", "abc", "https://f/abc")
    assert (out[2]["status"], out[2]["reason"]) == ("rejected", "dup")
    assert (out[3]["status"], out[3]["reason"]) == ("rejected", "timeout")
    assert (out[4]["status"], out[4]["reason"]) == ("rejected", "no orderId")
    assert out[5]["status"] == "no_reply" and out[5]["reason"] is None


def test_pending_and_stale_are_disjoint_with_exact_boundary(spark):
    orders = frame(spark, "payment_orders", [
        _order(1, ext_id="e1", hours_ago=72),   # exactly three days old: in neither
        _order(2, ext_id="e2", hours_ago=24),   # pending
        _order(3, ext_id="e3", hours_ago=96),   # stale, paid two days ago: still listed
        _order(4, ext_id="e4", hours_ago=96),   # stale, paid in band: not listed
        _order(5, ext_id="e5", hours_ago=24),   # paid: not pending
    ])
    ledger = frame(spark, "addons_pay_api", [
        _ledger(1, "e3", 1, 48), _ledger(2, "e4", 1, 90), _ledger(3, "e5", 1, 2), _ledger(4, "e5", 1, 2),
    ])
    pending = {r["id"] for r in payments.pending_orders(orders, ledger, AS_OF).collect()}
    stale = {r["id"] for r in payments.stale_orders(orders, ledger, AS_OF).collect()}
    assert pending == {2} and stale == {3}
    assert {r["id"] for r in payments.stale_orders(orders, ledger, AS_OF, any_payment=True).collect()} == set()


def test_settlement_paid_codes_and_shared_ids(spark):
    orders = frame(spark, "payment_orders", [
        _order(1, ext_id="a1"), _order(2, provider="bank_b", ext_id="b1"), _order(3, provider="bank_b", ext_id="b2"),
        _order(4, ext_id="a2"), _order(5, ext_id="a2", user_id=9), _order(6, ext_id="a3"),
    ])
    ledger = frame(spark, "addons_pay_api", [])
    replies = frame(spark, "service_replies", [
        dict(reply_id=1, service="bank_a", kind="status", ref="a1", body='{"orderStatus":0}', ts=ts("2024-01-30 00:00:00")),
        dict(reply_id=2, service="bank_b", kind="status", ref="b1", body='{"status":0}', ts=ts("2024-01-30 00:00:00")),
        dict(reply_id=3, service="bank_b", kind="status", ref="b2", body='{"status":"n/a"}', ts=ts("2024-01-30 00:00:00")),
        dict(reply_id=4, service="bank_a", kind="status", ref="a2", body='{"orderStatus":2,"amount":1}', ts=ts("2024-01-30 00:00:00")),
        dict(reply_id=5, service="bank_a", kind="status", ref="a3", body='{"orderStatus":2}', ts=ts("2024-02-05 00:00:00")),
    ])
    pending = payments.pending_orders(orders, ledger, AS_OF)
    posted, rejected = payments.settle_orders(pending, replies, AS_OF)
    rows = {(r["category"], r["misc_id"]): r for r in posted.collect()}
    assert set(rows) == {(2, "b1"), (1, "a2")}
    assert rows[(1, "a2")]["user_ref"] == 1 and rows[(1, "a2")]["amount"] == Decimal("19.99")
    assert {r["id"] for r in rejected.collect()} == {3}
    again = maintenance.new_rows(
        frame(spark, "addons_pay_api", [dict(record_id=1, misc_id="a2", category=1)]),
        posted, ["category", "misc_id"],
    )
    assert {r["misc_id"] for r in again.collect()} == {"b1"}


def test_reconciliation_states(spark):
    orders = frame(spark, "payment_orders", [
        _order(1), _order(2, ext_id="e2", hours_ago=10), _order(3, ext_id="e3", hours_ago=10),
        _order(4, ext_id="e4", hours_ago=100),
    ])
    ledger = frame(spark, "addons_pay_api", [_ledger(1, "e2", 1, 5, "5.00"), _ledger(2, "e2", 1, 4, "5.00")])
    out = {r["id"]: r for r in payments.order_reconciliation(orders, ledger, AS_OF).collect()}
    assert out[1]["state"] == "unregistered" and out[1]["postings"] == 0 and out[1]["paid_amount"] is None
    assert out[2]["state"] == "settled" and out[2]["postings"] == 2 and out[2]["paid_amount"] == Decimal("10.00")
    assert out[3]["state"] == "pending" and out[4]["state"] == "stale"


def test_receipts_status_and_notices(spark):
    receipts = frame(spark, "receipts", [
        dict(user_id=1, int_id="i1", ext_id="x1", contact="++7", state="new", update_time=ts("2024-01-30 12:00:00")),
        dict(user_id=1, int_id="i2", ext_id="x2", contact="7000", state="new", update_time=ts("2024-01-30 12:00:00")),
        dict(user_id=1, int_id="i3", ext_id="x3", contact="", state=None, update_time=ts("2024-01-30 12:00:00")),
        dict(user_id=1, int_id="i4", ext_id="x4", contact="7", state="done", update_time=ts("2024-01-30 23:59:50")),
    ])
    statuses = frame(spark, "receipt_statuses", [
        dict(ext_id="x1", state="done", error_description=None, ts=ts("2024-01-30 13:00:00")),
        dict(ext_id="x1", state="wait", error_description=None, ts=ts("2024-01-30 12:30:00")),
        dict(ext_id="x2", state="new", error_description=None, ts=ts("2024-01-30 13:00:00")),
        dict(ext_id="x3", state="done", error_description=None, ts=ts("2024-01-30 13:00:00")),
    ])
    nxt = {r["int_id"]: r for r in payments.apply_receipt_status(receipts, statuses, AS_OF).collect()}
    assert nxt["i1"]["state"] == "done" and nxt["i1"]["update_time"].day == 31
    assert nxt["i2"]["state"] == "new" and nxt["i2"]["update_time"].day == 30
    assert nxt["i3"]["state"] is None
    from datetime import timedelta

    notices = payments.receipt_notices(receipts, AS_OF, timedelta(seconds=30), "https://r/").collect()
    assert [(r["int_id"], r["phone"], r["url"]) for r in notices] == [("i4", "7", "https://r/receipts?id=x4&external_id=i4")]
    plus = payments.receipt_notices(
        receipts.withColumn("state", F.lit("done")), AS_OF, timedelta(days=1), "https://r/"
    ).filter("int_id = 'i1'").collect()
    assert plus[0]["phone"] == "+7"


def test_direct_links_whole_units(spark):
    audience = spark.createDataFrame([(1, "Ab 1", "7", Decimal("19.99"))], "uid bigint, user string, sms_tel string, amount decimal(38,2)")
    exact = payments.direct_payment_links(audience, "https://p/", "S1").collect()[0]
    whole = payments.direct_payment_links(audience, "https://p/", "S1", whole_units=True).collect()[0]
    assert exact["amount_minor"] == 1999 and whole["amount_minor"] == 1900
    assert exact["url"] == "https://p/?lite-version=true&service=S1&%D0%9B_%D0%A1%D0%A7%D0%95%D0%A2=Ab 1&amount=1999"


@pytest.mark.parametrize("body, status, reason", [
    ('{"orderId":"x","formUrl":"u"}', "registered", None), (' {"orderId":"x"} ', "registered", None),
    ('{"orderId":"x","formUrl":"u"} trailing', "rejected", "no orderId"), ('{"orderId":"x"}{"orderId":"y"}', "rejected", "no orderId"),
    ('{"orderId":"x"', "rejected", "no orderId"), ('[{"orderId":"x"}]', "rejected", "no orderId"), ("", "rejected", "no orderId"),
    ('{"orderId":5}', "rejected", "no orderId"), ('{"errorMessage":"busy"}', "rejected", "busy"), (None, "rejected", "no orderId"),
])
def test_only_one_whole_json_object_registers_an_order(spark, body, status, reason):
    """Bank replies made up for the test, broken ones included."""
    orders = frame(spark, "payment_orders", [dict(provider="bank_a", id=1, user_id=1)])
    reply = dict(reply_id=1, service="bank_a", kind="register", ref="1", body=body, ts=ts("2025-03-01 00:00:00"))
    got = payments.order_registration(orders, frame(spark, "service_replies", [reply])).first()
    assert (got["status"], got["reason"]) == (status, reason)
