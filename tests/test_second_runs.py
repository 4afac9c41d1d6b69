"""Tables as folders of part files, and jobs that run again after new rows have landed."""

from __future__ import annotations

import os
import shutil

from pyspark.sql import functions as F

from abonent.functions.text import numeric_prefix
from abonent.plans import billing_jobs, maintenance_jobs, network_jobs, payment_jobs, ticket_jobs
from abonent.sources.tables import id_ranges, latest_version


def _copy(source: str, target: str, *without: str) -> str:
    """Copy a table folder, leaving out some tables, into a folder that can be written to."""
    os.makedirs(target)
    for name in os.listdir(source):
        if name.removesuffix(".parquet") not in without:
            shutil.copyfile(f"{source}/{name}", f"{target}/{name}")
    return target


def test_numbers_in_text_stay_exact(spark):
    values = ["123456789", "12.34567", "1.00001", "10%", "", None]
    rows = spark.createDataFrame([(v,) for v in values], "v string").select(numeric_prefix("v").cast("string"))
    assert [r[0] and r[0].rstrip("0").rstrip(".") for r in rows.collect()] == ["123456789", "12.34567", "1.00001", "10", "0", None]


def test_payment_landed_between_runs_is_not_posted_again(spark, data_dir, scratch):
    tables = f"{data_dir}/sf0.01"
    expected, _ = payment_jobs.run_order_settlement(spark, tables, f"{scratch}/all")
    keys = [tuple(r) for r in expected.select("category", "misc_id").collect()]
    landed = spark.read.parquet(f"{data_dir}/sf0.01/addons_pay_api.parquet")
    category, misc_id = keys[0]
    paid = landed.limit(1).withColumn("category", F.lit(category)).withColumn("misc_id", F.lit(misc_id))
    paid = paid.withColumn("record_id", F.lit(10**9).cast("long")).select([F.col(c).cast(t) for c, t in landed.dtypes])
    more = _copy(tables, f"{scratch}/more", "addons_pay_api")
    landed.unionByName(paid).write.parquet(f"{more}/addons_pay_api.parquet")
    payment_jobs.run_order_settlement(spark, more, f"{scratch}/rest")
    posted = spark.read.parquet(f"{scratch}/rest/addons_pay_api")
    assert {tuple(r) for r in posted.select("category", "misc_id").collect()} == set(keys[1:])


def test_bad_inventory_reply_keeps_the_last_list(spark, data_dir, scratch):
    good = f"{data_dir}/sf0.01"
    first = spark.read.parquet(maintenance_jobs.run_registry_refresh(spark, good, scratch))
    broken = f"{scratch}/tables"
    replies = spark.read.parquet(f"{good}/service_replies.parquet")
    replies.withColumn("body", F.lit("<html>error</html>")).write.parquet(f"{broken}/service_replies.parquet")
    second = spark.read.parquet(maintenance_jobs.run_registry_refresh(spark, broken, scratch))
    assert first.count() > 0 and first.exceptAll(second).isEmpty() and second.exceptAll(first).isEmpty()


def _with_table(spark, source: str, target: str, name: str, rows) -> str:
    """A copy of a table folder in which one table is replaced."""
    _copy(source, target, name)
    rows.write.parquet(f"{target}/{name}.parquet")
    return target


def test_tickets_landed_later_are_closed_and_each_closing_has_a_note(spark, data_dir, scratch):
    sf = f"{data_dir}/sf0.01"
    first = {r["ticketid"] for r in ticket_jobs.run_ticket_transition(spark, sf, scratch, "close").collect()}
    landed = spark.read.parquet(f"{sf}/tickets_tickets.parquet")
    one = min(first)
    # One ticket is performed anew after its closing, another one is new.
    later = F.lit("2025-03-01T12:00:00+00:00").cast("timestamp")
    again = landed.filter(F.col("ticketid") == one).withColumn("performingdate", later)
    new = again.withColumn("ticketid", F.lit(10**9).cast("long"))
    rows = landed.filter(F.col("ticketid") != one).unionByName(again).unionByName(new)
    more = _with_table(spark, sf, f"{scratch}/more", "tickets_tickets", rows)
    second = ticket_jobs.run_ticket_transition(spark, more, scratch, "close", as_of="2025-03-02T00:00:00Z")
    closed = {r["ticketid"] for r in second.collect()}
    assert closed & (first | {10**9}) == {one, 10**9}
    assert spark.read.parquet(f"{scratch}/tickets_notes").count() == len(first) + len(closed)
    newest = spark.read.parquet(latest_version(spark, f"{scratch}/tickets_tickets"))
    assert newest.filter(F.col("ticketid").isin(*closed) & (F.col("statustypeid") == 2)).count() == len(closed)


def test_deposits_landed_later_stay_when_billing_days_shift(spark, data_dir, scratch):
    sf = f"{data_dir}/sf0.01"
    moved = {r["uid"]: r["new_day"] for r in billing_jobs.run_billing_day_shift(spark, sf, scratch).collect()}
    users = spark.read.parquet(f"{sf}/users.parquet").withColumn("deposit", F.lit(7).cast("decimal(18,6)"))
    more = _with_table(spark, sf, f"{scratch}/more", "users", users)
    assert billing_jobs.run_billing_day_shift(spark, more, scratch).count() == 0
    newest = spark.read.parquet(latest_version(spark, f"{scratch}/users"))
    assert newest.filter("deposit = 7").count() == users.count()
    assert moved and {r["uid"]: r["date_abonka"] for r in newest.filter(F.col("uid").isin(*moved)).collect()} == moved


def test_reminders_become_orders_once_and_take_their_bank_id(spark, data_dir, scratch):
    sf = f"{data_dir}/sf0.01"
    before = spark.read.parquet(f"{sf}/payment_orders.parquet")
    first = spark.read.parquet(payment_jobs.run_order_table_update(spark, sf, scratch))
    reminders = payment_jobs.payment_reminder_job(spark, sf)
    new = first.join(before, ["provider", "id"], "left_anti")
    columns = ["provider", "id", "user_id", "order_id", "order_price"]
    assert 0 < new.count() == reminders.count() and new.select(columns).exceptAll(reminders.select(columns)).isEmpty()
    second = spark.read.parquet(payment_jobs.run_order_table_update(spark, sf, scratch))
    assert second.count() == first.count() == before.count() + new.count()
    # A bank reply made up for the test registers the first new order.
    order = new.orderBy("id").first()
    reply = spark.read.parquet(f"{sf}/service_replies.parquet").limit(1).select(
        F.lit(10**9).cast("long").alias("reply_id"), F.lit(order["provider"]).alias("service"), F.lit("register").alias("kind"),
        F.lit(str(order["id"])).alias("ref"), F.lit('{"orderId":"new-1","formUrl":"https://pay/new-1"}').alias("body"),
        F.lit(None).cast("string").alias("transport_error"), F.lit("2025-03-01T01:00:00+00:00").cast("timestamp").alias("ts"),
    )
    more = _with_table(spark, sf, f"{scratch}/more", "service_replies", reply)
    third = spark.read.parquet(payment_jobs.run_order_table_update(spark, more, scratch, as_of="2025-04-01T00:00:00Z"))
    taken = third.filter((F.col("provider") == order["provider"]) & (F.col("id") == order["id"])).collect()
    assert [r["ext_id"] for r in taken] == ["new-1"]
    assert third.count() > second.count()


def test_finished_copies_are_recognised(spark, data_dir, scratch):
    runs = [maintenance_jobs.database_snapshot(spark, f"{data_dir}/sf0.001", destinations=[scratch]) for _ in range(2)]
    assert all(r.filter("NOT ok").isEmpty() and not r.isEmpty() for r in runs)


def test_attack_warnings_are_written_once(spark, data_dir, scratch):
    counts = [network_jobs.run_login_attack_warnings(spark, f"{data_dir}/sf0.01", scratch).count() for _ in range(2)]
    assert counts[0] > 0 and counts[1] == 0


def test_stale_sessions_take_a_stop_time(spark, data_dir, scratch):
    sf = f"{data_dir}/sf0.01"
    closed = spark.read.parquet(network_jobs.run_stale_sessions(spark, sf, scratch))
    before = spark.read.parquet(f"{sf}/radacct.parquet")
    open_before, open_after = (d.filter("acctstoptime IS NULL").count() for d in (before, closed))
    assert closed.count() == before.count() and open_after < open_before


def test_id_ranges_split_a_skewed_table_evenly(spark):
    """Nine tenths of the ids lie in a narrow band far from the others."""
    known = spark.range(900).selectExpr("5000000 + id AS uid").unionByName(spark.range(100).selectExpr("id * 1000 AS uid"))
    ranges = id_ranges(known, "uid", 10)
    rows = known.unionByName(spark.createDataFrame([(None,), (-5,), (10**12,)], "uid long"))
    counts = [rows.filter(r).count() for r in ranges]
    assert len(ranges) == 10 and sum(counts) == 1003 and max(counts) < 150
    assert id_ranges(known.limit(0)) == ["1 = 1"]


def test_reminders_of_every_kind_are_ordered_once(spark, data_dir, scratch):
    """Requests made before the table is updated become its orders; none is made anew."""
    sf, key = f"{data_dir}/sf0.01", ["provider", "id"]
    requested = [
        payment_jobs.run_reminder_orders(spark, sf, scratch, kind, provider).select(*key, "user_id", "order_price", "order_time")
        for kind, provider in (("payment", "bank_a"), ("block", "bank_a"), ("credit", "bank_b"))
    ]
    before = spark.read.parquet(f"{sf}/payment_orders.parquet")
    # Another moment of the same local day asks for nothing that is already ordered.
    for as_of in ("2025-03-01T00:00:00Z", "2025-03-01T03:00:00Z"):
        after = spark.read.parquet(payment_jobs.run_order_table_update(spark, sf, scratch, as_of=as_of))
        new = after.join(before, key, "left_anti").select(requested[0].columns)
        wanted = requested[0].unionByName(requested[1]).unionByName(requested[2])
        assert new.count() == wanted.count() == new.select(*key).distinct().count() > 0
        assert new.exceptAll(wanted).isEmpty()
