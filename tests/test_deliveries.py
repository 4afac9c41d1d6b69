"""Messages, logs, lists and tables that jobs hand over, written once per occasion."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from abonent.operators import payments
from abonent.plans import delivery_jobs
from tests.fixtures import frame, ts, user

NOW = ts("2025-03-01 12:00:00")
SECOND, MINUTE, DAY = timedelta(seconds=1), timedelta(minutes=1), timedelta(days=1)


def _land(spark, folder: str, **tables) -> str:
    for name, rows in tables.items():
        frame(spark, name, rows).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.fixture()
def landed(spark, scratch):
    """Made-up billing rows: two subscribers, one without a phone, and events just before NOW."""
    sessions = [
        dict(radacctid=i, acctuniqueid=f"s{i}", uid=i, username=f"u{i}", nasipaddress=f"r{i % 2}",
             acctstarttime=NOW - DAY, acctstoptime=None) for i in (1, 2, 3)
    ]
    return _land(
        spark, f"{scratch}/tables",
        users=[user(1), user(2), user(3, sms_tel="")],
        names=[dict(first_name="Анна", country="RU", gender="female")],
        logs_auth_cabinet=[dict(login="U1 ", auth_type="allowed", auth_date=NOW - SECOND)],
        bugh_uslugi_stat=[
            dict(uid=1, usluga=3, active=1, date_start=NOW - 30 * SECOND),
            dict(uid=3, usluga=3, active=1, date_start=NOW - 30 * SECOND),
            dict(uid=2, usluga=3, active=0, date_start=NOW - DAY, date_stop=NOW - 2 * MINUTE),
        ],
        logs=[dict(uid=2, stuffid=0, logtypeid=1, valuename="ext_discount_global", oldvalue="10", newvalue=None,
                   date=NOW - SECOND)],
        receipts=[
            dict(user_id=1, int_id="1", ext_id="e1", contact="+70001", state="done", update_time=NOW - SECOND),
            dict(user_id=2, int_id="2", ext_id="e2", contact="70002", state="wait", update_time=NOW - MINUTE),
            dict(user_id=2, int_id="3", ext_id=None, contact="70002", state="wait", update_time=NOW - MINUTE),
        ],
        receipt_statuses=[dict(ext_id="e2", state="done", ts=NOW - SECOND)],
        radacct=sessions,
        tickets_tickets=[dict(ticketid=1, useruid=1, statustypeid=1, show_ticket_to_user=1, creationdate=NOW - MINUTE)],
        stuff_personal=[
            dict(stuffid=1, aclid=1, phone_mob="79", date_birth=date(1990, 3, 1)), dict(stuffid=2, aclid=2, phone_mob="78"),
        ],
        logs_auth_admin=[dict(stuffid=2, auth_type="allowed", auth_date=NOW - SECOND)],
        radnas=[dict(nasname="r1", naslogin="api", nastype="mikrotik")],
        router_items=[dict(nasname="r1", kind="filter", item_id="*5", comment="bank")],
        networks=[dict(tag="bank", cidr="10.0.0.0/8"), dict(tag="bank", cidr="192.168.0.0/16")],
        sms_logs=[dict(sms_id=1, uid=1, sms_phone="70001", sms_text="hi", sms_error_text="busy",
                       sms_send_datetime=NOW - MINUTE)],
        resend_replies=[dict(sms_id=1, body='{"id": 5}', ts=NOW)],
    )


@pytest.mark.parametrize("kind, uids", [
    ("login", [1]), ("boost", [1]), ("discount", [2]), ("receipt", [1]), ("birthday", [1, 2]), ("new_year", []),
    ("staff_login", [None]), ("staff_birthday", [None]),
])
def test_notices_are_written_once(spark, landed, scratch, kind, uids):
    out = f"{scratch}/out"
    first = delivery_jobs.run_notices(spark, landed, out, kind, NOW)
    # The next check still sees the same event, but it is no new occasion.
    again = delivery_jobs.run_notices(spark, landed, out, kind, NOW + SECOND)
    assert sorted(r["uid"] for r in first.collect()) == uids and again.count() == 0
    assert spark.read.parquet(f"{out}/outbox").count() == len(uids)


def test_discount_notices_wait_out_the_night(spark, landed, scratch):
    """The discount ended just before 03:00 local time; the message goes out at 10:00."""
    sent = delivery_jobs.run_notices(spark, landed, f"{scratch}/out", "discount", NOW, "Etc/GMT+9").first()
    assert sent["send_at"].replace(tzinfo=None) == datetime(2025, 3, 1, 19)
    assert delivery_jobs.run_notices(spark, landed, f"{scratch}/out", "login", NOW).first()["send_at"].hour == 12


def test_all_greetings_of_a_day_are_written_once(spark, landed, scratch):
    staff = spark.read.parquet(f"{landed}/stuff_personal.parquet")
    sent = [delivery_jobs.run_greetings(spark, landed, scratch, staff, NOW + timedelta(hours=h)).count() for h in (0, 2)]
    assert sent == [3, 0]


def test_greetings_follow_the_local_day(spark, landed, scratch):
    for kind, day in [("birthday", "2025-03-01"), ("new_year", "2024-12-31"), ("womens_day", "2025-03-08")]:
        sent = [
            delivery_jobs.run_notices(spark, landed, f"{scratch}/{kind}", kind, ts(f"{day} {hour}:00:00"), "UTC").count()
            for hour in ("08", "09")
        ]
        assert sent == [2, 0], kind


def test_replies_reach_the_log_once_and_resends_clear_errors(spark, landed, scratch):
    out = f"{scratch}/out"
    key = delivery_jobs.run_notices(spark, landed, out, "login", NOW).first()["message_key"]
    _land(spark, landed, gateway_replies=[
        dict(message_key=key, sms_id=2, gateway="gateway_a", body='{"error": {"description": "no route"}}', ts=NOW),
        dict(message_key=key, sms_id=1, gateway="gateway_a", body="{}", ts=NOW),  # already in the landed log
    ])
    assert [r["sms_id"] for r in delivery_jobs.run_delivery_log(spark, landed, out).collect()] == [2]
    assert delivery_jobs.run_delivery_log(spark, landed, out).count() == 0
    for at in (NOW + SECOND, NOW + DAY):  # a day later the message is no longer queued, yet its outcome stays
        log = spark.read.parquet(delivery_jobs.run_resend_outcomes(spark, landed, out, at))
        assert {r["sms_id"]: r["sms_error_text"] for r in log.collect()} == {1: "", 2: "no route"}


def test_receipt_states_stay_after_the_look_back(spark, landed, scratch):
    for at in (NOW, NOW + 3 * DAY):
        rows = spark.read.parquet(delivery_jobs.run_receipt_status_refresh(spark, landed, scratch, at))
        assert {r["int_id"]: r["state"] for r in rows.collect()} == {"1": "done", "2": "done", "3": "wait"}


def test_administrators_are_told_once(spark, landed, scratch):
    kinds = ("new", "ageing", "outage")
    first = delivery_jobs.run_admin_alerts(spark, landed, scratch, NOW, kinds).collect()
    assert [(r["kind"], r["phone"], r["text"][-2:]) for r in first] == [("new", "79", " 1")]
    assert delivery_jobs.run_admin_alerts(spark, landed, scratch, NOW, kinds).count() == 0


@pytest.mark.parametrize("kind, items", [
    ("boost_start", {("r1", "s1"), ("r1", "s3")}), ("boost_end", {("r0", "s2")}),
    ("sessions", {("r1", "s1"), ("r0", "s2"), ("r1", "s3")}), ("queues", {("r1", "u1"), ("r0", "u2"), ("r1", "u3")}),
])
def test_each_router_gets_its_removals(spark, landed, scratch, kind, items):
    path = delivery_jobs.run_router_removals(spark, landed, scratch, kind, NOW)
    assert {(r["nasname"], r["item_id"]) for r in spark.read.parquet(path).collect()} == items


def test_firewall_steps_are_written_in_order(spark, landed, scratch):
    path = delivery_jobs.run_firewall_plan(spark, landed, scratch)
    rows = spark.read.parquet(f"{path}/nasname=r1").withColumn("_file", F.input_file_name()).withColumn(
        "_row", F.monotonically_increasing_id()
    ).orderBy("_file", "_row").collect()
    assert [r["step"] for r in rows] == [1, 4, 5, 6, 7, 7]


def test_latest_open_order_is_the_newest_without_a_bank_id(spark):
    orders = frame(spark, "payment_orders", [
        dict(provider="bank_b", id=i, user_id=1, ext_id=ext, order_price=Decimal(5), order_time=NOW - age)
        for i, ext, age in [(1, None, 2 * SECOND), (2, None, SECOND), (3, "taken", SECOND), (4, None, MINUTE)]
    ])
    assert [tuple(r) for r in payments.latest_open_order(orders, NOW).collect()] == [("bank_b", 1, 2, "2")]
