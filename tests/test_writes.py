"""Jobs that write: a second run with the same evaluation time changes nothing."""

from __future__ import annotations

from abonent.plans import payment_jobs, ticket_jobs


def test_settlement_rerun_adds_nothing(spark, data_dir, scratch):
    sf = f"{data_dir}/sf0.01"
    first, _ = payment_jobs.run_order_settlement(spark, sf, scratch)
    n1 = spark.read.parquet(f"{scratch}/addons_pay_api").count()
    posted = first.count()
    second, _ = payment_jobs.run_order_settlement(spark, sf, scratch)
    assert posted > 0 and second.count() == 0
    assert spark.read.parquet(f"{scratch}/addons_pay_api").count() == n1
    ledger = spark.read.parquet(f"{scratch}/addons_pay_api")
    assert ledger.select("record_id").distinct().count() == n1
    cats = {r["category"] for r in spark.read.parquet(f"{scratch}/addons_pay_api_category").collect()}
    assert cats == {1, 2}


def test_reminder_orders_rerun_adds_nothing(spark, data_dir, scratch):
    sf = f"{data_dir}/sf0.01"
    first = payment_jobs.run_reminder_orders(spark, sf, scratch).count()
    second = payment_jobs.run_reminder_orders(spark, sf, scratch).count()
    assert first > 0 and second == 0
    assert spark.read.parquet(f"{scratch}/order_requests").count() == first


def test_ticket_start_rerun_changes_nothing(spark, data_dir, scratch):
    sf = f"{data_dir}/sf0.01"
    changes = ticket_jobs.run_ticket_transition(spark, sf, scratch, "start").count()
    again = ticket_jobs.run_ticket_transition(spark, sf, scratch, "start").count()
    assert changes > 0 and again == 0
    logs = spark.read.parquet(f"{scratch}/tickets_logs")
    notes = spark.read.parquet(f"{scratch}/tickets_notes")
    assert logs.count() == notes.count() == changes
    from abonent.sources.tables import latest_version

    snap = spark.read.parquet(latest_version(spark, f"{scratch}/tickets_tickets"))
    assert snap.filter("statustypeid = 3 AND inwork_by_stuffid = 1").count() >= changes
    assert latest_version(spark, f"{scratch}/tickets_tickets").endswith("v=2")


def test_billing_day_shift_writes_once(spark, data_dir, scratch):
    from abonent.plans import billing_jobs
    from abonent.sources.tables import latest_version

    sf = f"{data_dir}/sf0.01"
    changes = billing_jobs.run_billing_day_shift(spark, sf, scratch).collect()
    again = billing_jobs.run_billing_day_shift(spark, sf, scratch).count()
    assert changes and again == 0
    logs = spark.read.parquet(f"{scratch}/logs").collect()
    assert [(r["uid"], r["oldvalue"], r["newvalue"], r["valuename"], r["stuffid"]) for r in logs] == [
        (c["uid"], str(c["old_day"]), str(c["new_day"]), "date_abonka", 0) for c in changes
    ]
    users = spark.read.parquet(latest_version(spark, f"{scratch}/users"))
    moved = {r["uid"]: r["date_abonka"] for r in users.filter(users.uid.isin([c["uid"] for c in changes])).collect()}
    assert moved == {c["uid"]: c["new_day"] for c in changes}
    assert users.count() == spark.read.parquet(f"{sf}/users.parquet").count()


def test_birthday_bonus_posts_once(spark, data_dir, scratch):
    from abonent.plans import billing_jobs

    sf = f"{data_dir}/sf0.01"
    first = billing_jobs.run_birthday_bonus(spark, sf, scratch).count()
    second = billing_jobs.run_birthday_bonus(spark, sf, scratch).count()
    assert first > 0 and second == 0
    ledger = spark.read.parquet(f"{scratch}/addons_pay_api")
    assert ledger.select("record_id").distinct().count() == ledger.count()
    cats = {r["category"] for r in spark.read.parquet(f"{scratch}/addons_pay_api_category").collect()}
    assert -1 in cats


def test_reminder_messages_only_for_registered(spark, data_dir, scratch):
    from pyspark.sql import functions as F

    from abonent.plans import payment_jobs
    from abonent.sources.tables import Tables

    sf = f"{data_dir}/sf0.01"
    orders = payment_jobs.run_reminder_orders(spark, sf, scratch).collect()
    ids = sorted(r["id"] for r in orders)
    # Bank and gateway replies made up for the test: the first order registers, the second is refused.
    replies = [
        (9_000_001, "bank_a", "register", str(ids[0]), '{"orderId":"new-1","formUrl":"https://pay/new-1"}', None),
        (9_000_002, "bank_a", "register", str(ids[1]), '{"errorCode":"1","errorMessage":"refused"}', None),
    ]
    landed = f"{scratch}/landed"
    Tables(spark, sf).service_replies.write.parquet(f"{landed}/service_replies.parquet")
    spark.createDataFrame(replies, "reply_id bigint, service string, kind string, ref string, body string, "
                                   "transport_error string").withColumn(
        "ts", F.lit("2025-03-01T01:00:00+00:00").cast("timestamp")
    ).write.mode("append").parquet(f"{landed}/service_replies.parquet")
    for name in ("users", "packets", "users_custom_fields", "bugh_plategi_stat", "bugh_uslugi_stat", "payment_orders"):
        spark.read.parquet(f"{sf}/{name}.parquet").write.parquet(f"{landed}/{name}.parquet")
    outbox = payment_jobs.run_reminder_messages(spark, landed, scratch).collect()
    assert len(outbox) == 1 and "https://pay/new-1" in outbox[0]["text"]
    rejected = spark.read.parquet(f"{scratch}/rejected_registrations").collect()
    assert [(r["id"], r["reason"]) for r in rejected] == [(ids[1], "refused")]
    gateway = spark.createDataFrame(
        [(outbox[0]["message_key"], 1, "gateway_a", '{"error":{"description":"blocked"}}', None)],
        "message_key string, sms_id bigint, gateway string, body string, transport_error string",
    ).withColumn("ts", F.lit("2025-03-01T01:05:00+00:00").cast("timestamp"))
    payment_jobs.run_reminder_messages(spark, landed, scratch, gateway_replies=gateway)
    payment_jobs.run_reminder_messages(spark, landed, scratch, gateway_replies=gateway)
    log = spark.read.parquet(f"{scratch}/sms_logs").collect()
    assert [(r["sms_id"], r["sms_error_text"]) for r in log] == [(1, "blocked")]
    assert spark.read.parquet(f"{scratch}/outbox").count() == 1


def test_snapshot_alert_when_every_destination_fails(spark, data_dir, scratch):
    from abonent.plans import maintenance_jobs
    from tests.fixtures import frame

    staff = frame(spark, "stuff_personal", [dict(stuffid=1, aclid=1, phone_mob="p1")])
    manifest, alerts = maintenance_jobs.run_database_snapshot(
        spark, f"{data_dir}/sf0.001", ["/proc/nowhere"], scratch, staff,
    )
    assert manifest.filter("ok").count() == 0 and alerts.count() == 1
    manifest, alerts = maintenance_jobs.run_database_snapshot(
        spark, f"{data_dir}/sf0.001", [f"{scratch}/copies"], scratch, staff,
    )
    assert manifest.filter("NOT ok").count() == 0 and alerts.count() == 0
    # The same run again adds neither manifest rows nor messages.
    for _ in range(2):
        _, alerts = maintenance_jobs.run_database_snapshot(
            spark, f"{data_dir}/sf0.001", ["/proc/nowhere"], f"{scratch}/again", staff,
        )
    assert alerts.count() == 0 and spark.read.parquet(f"{scratch}/again/outbox").count() == 1
    assert spark.read.parquet(f"{scratch}/again/snapshot_manifest").count() == manifest.count()
