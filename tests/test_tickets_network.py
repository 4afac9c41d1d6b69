"""Ticket counts and transitions; logins, outages, boosts and router plans."""

from __future__ import annotations

import json
import time
from datetime import timedelta

from pyspark.sql import functions as F

from abonent.operators import network, sessions
from tests.fixtures import frame, ts, user

AS_OF = ts("2024-01-31 00:00:00")


def _ticket(tid, status, hours_ago, performers=None, performing_hours_ago=None, show=1):
    return dict(
        ticketid=tid, statustypeid=status, show_ticket_to_user=show,
        creationdate=AS_OF - timedelta(hours=hours_ago), performer_ids=performers,
        performingdate=None if performing_hours_ago is None else AS_OF - timedelta(hours=performing_hours_ago),
    )


def _auth(login, seconds_ago, kind="allowed"):
    return dict(login=login, auth_type=kind, auth_date=AS_OF - timedelta(seconds=seconds_ago))


def test_login_notice_quiet_period(spark):
    users = frame(spark, "users", [user(1, user="Anna "), user(2, user="bob", sms_tel="shared"),
                                   user(3, user="bob2", sms_tel="shared"), user(4, user="carl")])
    auth = frame(spark, "logs_auth_cabinet", [
        _auth("anna", 5), _auth("ANNA", 21 * 60),            # notice
        _auth("bob", 5), _auth("bob2", 5),                   # one row for the shared phone
        _auth("carl", 5), _auth("carl", 600),                # inside quiet: no notice
        _auth(" anna", 5), _auth("dave", 5, "Allowed"),
    ])
    out = network.subscriber_logins(users, auth, AS_OF).collect()
    assert sorted((r["sms_tel"], r["uid"]) for r in out) == [("70001", 1), ("shared", 2)]


def _session(rid, uid, start_min_ago, stop_min_ago=None, uid_null=False):
    return dict(
        radacctid=rid, acctuniqueid=f"s{rid}", uid=None if uid_null else uid, username=f"u{uid}", nasipaddress="r1",
        acctstarttime=AS_OF - timedelta(minutes=start_min_ago),
        acctstoptime=None if stop_min_ago is None else AS_OF - timedelta(minutes=stop_min_ago),
    )


def test_mass_outage_threshold_and_bands(spark):
    users = frame(spark, "users", [user(i) for i in range(1, 13)])
    rows = [_session(i, i, 60, 5) for i in range(1, 10)]          # nine fresh drops
    rows += [_session(20, 10, 60, 10)]                           # exactly one window ago: neither band
    rows += [_session(21, 11, 60, 5), _session(22, 11, 60, 30)]  # dropped earlier too
    rows += [_session(23, 12, 60, 5), _session(24, 12, 2)]        # back online
    rows += [_session(25, 99, 60, 5), _session(26, 5, 60, 5, uid_null=True)]
    sessions = frame(spark, "radacct", rows)
    assert network.mass_outage(users, sessions, AS_OF).count() == 0
    more = sessions.unionByName(frame(spark, "radacct", [_session(30, 10, 60, 3)]))
    assert network.mass_outage(users, more, AS_OF).collect()[0]["offline"] == 10


def test_outage_history_equals_repeated_checks(spark, data_dir):
    from abonent.sources.tables import Tables

    t = Tables(spark, f"{data_dir}/sf0.01")
    start, end = ts("2025-02-28 18:00:00"), ts("2025-03-01 00:00:00")
    hist = {r["run_at"].replace(tzinfo=None): r["offline"] for r in network.outage_history(
        t.users, t.radacct, start, end, threshold=2, hours=(0, 23)).collect()}
    brute = {}
    for k in range(36):
        at = start + timedelta(minutes=10 * k)
        got = network.mass_outage(t.users, t.radacct, at, threshold=2).collect()
        if got:
            brute[at.replace(tzinfo=None)] = got[0]["offline"]
    assert hist == brute and brute


def test_router_outages_stay_quick_when_every_window_has_one(spark):
    """Ten subscribers of one router drop every twenty minutes for nine months and return 18 minutes later."""
    n = 20_000
    first = int(ts("2023-01-01 00:00:00").timestamp())
    bound = F.lit(first) + F.floor(F.col("id") / 10) * 1200
    rows = spark.range(10 * n).select(
        F.col("id").alias("radacctid"), F.col("id").cast("string").alias("acctuniqueid"), (F.col("id") % 10).alias("uid"),
        F.lit("r1").alias("nasipaddress"), F.timestamp_seconds(bound - 60).alias("acctstarttime"),
        F.timestamp_seconds(bound + 60).alias("acctstoptime"),
    )
    begin = time.monotonic()
    found = sessions.router_outages(rows, ts("2023-01-01 00:00:00") + timedelta(seconds=1200 * n - 60)).groupBy(
        "online", "dropped", "returned", "lost_seconds"
    ).count().collect()
    assert time.monotonic() - begin < 60
    assert sorted(tuple(map(int, r)) for r in found) == [(10, 10, 0, 10800, 1), (10, 10, 10, 10800, n - 1)]


def test_boost_windows_are_inclusive(spark):
    users = frame(spark, "users", [user(1), user(2, state=2), user(3, sms_tel=None)])
    services = frame(spark, "bugh_uslugi_stat", [
        dict(uid=1, usluga=3, active=1, date_start=AS_OF - timedelta(minutes=1)),
        dict(uid=2, usluga=3, active=1, date_start=AS_OF),
        dict(uid=3, usluga=3, active=1, date_start=AS_OF),
    ])
    assert [r["uid"] for r in network.boost_notices(users, services, AS_OF).collect()] == [1]
    started = network.boost_logins(users, network.boost_started_uids(services, AS_OF, timedelta(minutes=1)))
    assert sorted(r["user"] for r in started.collect()) == ["u1", "u3"]


def test_session_resets_pick_lowest_position(spark):
    items = frame(spark, "radacct", [
        dict(radacctid=1, acctuniqueid="a", uid=1, username="u1", nasipaddress="r1", acctstarttime=ts("2024-01-30 10:00:00")),
        dict(radacctid=2, acctuniqueid="b", uid=1, username="u1", nasipaddress="r1", acctstarttime=ts("2024-01-30 09:00:00")),
        dict(radacctid=3, acctuniqueid="c", uid=1, username="u1", nasipaddress="r2", acctstarttime=ts("2024-01-30 11:00:00")),
        dict(radacctid=4, acctuniqueid="d", uid=1, username="U1", nasipaddress="r1", acctstarttime=ts("2024-01-30 08:00:00")),
    ])
    logins = spark.createDataFrame([("u1",), ("u1",)], "user string")
    out = sorted((r["nasname"], r["item_id"]) for r in network.session_resets(logins, network.live_sessions(items)).collect())
    assert out == [("r1", "b"), ("r2", "c")]


def test_firewall_plan_example(spark):
    routers = spark.createDataFrame([("r1", "api")], "nasname string, naslogin string")
    items = frame(spark, "router_items", [
        dict(nasname="r1", kind="filter", item_id="*1", comment="green"),
        dict(nasname="r1", kind="nat", item_id="*2", comment="green"),
        dict(nasname="r1", kind="address", item_id="*3", list="green"),
        dict(nasname="r1", kind="filter", item_id="*4", comment="other"),
    ])
    nets = frame(spark, "networks", [dict(tag="green", cidr="10.0.0.0/8"), dict(tag="green", cidr="192.168.0.0/16")])
    plan = network.firewall_plan(routers, items, nets).orderBy("step", "item_id", "attrs").collect()
    assert [r["action"] for r in plan] == ["remove"] * 3 + ["add"] * 5
    assert [r["step"] for r in plan] == [1, 2, 3, 4, 5, 6, 7, 7]
    assert json.loads(plan[3]["attrs"]) == {
        "chain": "forward", "action": "accept", "comment": "green", "src-address-list": "green", "place-before": "*0",
    }
    assert json.loads(plan[6]["attrs"]) == {"list": "green", "address": "10.0.0.0/8"}


def test_managed_routers_never_return_password(spark):
    nas = spark.createDataFrame(
        [("r1", "api", "mikrotik", "p"), ("", "api", "mikrotik", "p"), ("r3", "api", "other", "p")],
        "nasname string, naslogin string, nastype string, naspass string",
    )
    out = network.managed_routers(nas)
    assert out.columns == ["nasname", "naslogin"] and out.count() == 1
    assert network.queue_flush(frame(spark, "radacct", [
        dict(radacctid=1, acctuniqueid="a", username="u", nasipaddress="r"),
        dict(radacctid=2, acctuniqueid="b", username="u", nasipaddress="r"),
    ])).count() == 1

