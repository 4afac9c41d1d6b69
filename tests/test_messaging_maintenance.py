"""Audiences, outbox and delivery log; registry reloads, keyed updates and snapshots."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import functions as F

from abonent.operators import maintenance
from tests.fixtures import frame, ts, user

AS_OF = ts("2025-03-01 00:00:00")


def _inventory(reply_id, body, minutes_ago):
    return dict(reply_id=reply_id, service="devices", kind="inventory", body=body, ts=AS_OF - timedelta(minutes=minutes_ago))


def test_device_reload_guards(spark):
    current = frame(spark, "radcheck", [dict(username="old", attribute="Auth-Type", op=":=", value="Accept")])
    cases = {
        '{"code":1,"result":null}': ["old"],
        '{"code":0,"result":null}': ["old"],
        '{"code":0,"result":[]}': [],
        '{"code":0,"result":[["a","x",0],["a","x",0],["b"]]}': ["a", "a", "b"],
        '{"code":0,"result":[["a"': ["old"],
    }
    for body, expected in cases.items():
        replies = frame(spark, "service_replies", [_inventory(1, body, 5)])
        got = sorted(r["username"] for r in maintenance.refresh_devices(replies, current, AS_OF).collect())
        assert got == expected, body
    newest_bad = frame(spark, "service_replies", [
        _inventory(1, '{"code":0,"result":[["a"]]}', 20), _inventory(2, '{"code":1,"result":null}', 5),
    ])
    assert [r["username"] for r in maintenance.refresh_devices(newest_bad, current, AS_OF).collect()] == ["a"]
    routers = frame(spark, "service_replies", [dict(reply_id=1, service="routers", kind="inventory",
                                                     body='{"code":0,"result":[["10.0.0.1","x"]]}', ts=AS_OF)])
    nas = frame(spark, "nas", [])
    assert [tuple(r) for r in maintenance.refresh_routers(routers, nas, AS_OF, "s3cret").collect()] == [("10.0.0.1", "s3cret")]


def test_apply_changes_sets_null_and_ignores_unknown(spark):
    target = spark.createDataFrame([(1, "a", "x"), (2, "b", "y")], "k int, v string, w string")
    changes = spark.createDataFrame([(1, None), (9, "z")], "k int, v string")
    out = {r["k"]: (r["v"], r["w"]) for r in maintenance.apply_changes(target, changes, ["k"], ["v"]).collect()}
    assert out == {1: (None, "x"), 2: ("b", "y")}


def test_snapshots_and_retention(spark, scratch):
    tables = {"users": frame(spark, "users", [user(1), user(2)])}
    manifest = maintenance.snapshot_tables(spark, tables, [f"{scratch}/d1", "/proc/forbidden"], "billing-main--2025")
    rows = {r["destination"]: (r["rows"], r["ok"]) for r in manifest.collect()}
    assert rows == {f"{scratch}/d1": (2, True), "/proc/forbidden": (2, False)}
    listing = frame(spark, "snapshot_listing", [
        dict(destination=f"{scratch}/d1", name="billing-main--old", type="file", modified=AS_OF - timedelta(seconds=604800)),
        dict(destination=f"{scratch}/d1", name="billing-main--older", type="file", modified=AS_OF - timedelta(seconds=604801)),
        dict(destination=f"{scratch}/d1", name="billing-main--dir", type="dir", modified=AS_OF - timedelta(days=30)),
        dict(destination="/proc/forbidden", name="billing-main--older", type="file", modified=AS_OF - timedelta(days=30)),
    ])
    ok_manifest = manifest.filter(F.col("ok"))
    out = maintenance.expired_snapshots(listing, ok_manifest, "billing", AS_OF).collect()
    assert [r["name"] for r in out] == ["billing-main--older"]


def test_broken_inventory_replies_are_passed_over(spark):
    """Text after the object makes a reply invalid; the search goes back until one is valid. Replies are made up."""
    good = '{"code":0,"result":[["dev1"],["dev1"]]}'
    bodies = [good, *[f"{good} <html>error"] * 9, '{"code":1,"result":[["x"]]}', '{"code":0,"result":null}', '{"code":"0","result":[]}']
    replies = frame(spark, "service_replies", [
        dict(reply_id=i, service="devices", kind="inventory", body=b, ts=AS_OF - timedelta(minutes=20 - i // 2))
        for i, b in enumerate(bodies)
    ])
    current = frame(spark, "radcheck", [dict(username="old", attribute="a", op=":=", value="v")])
    names = lambda rows: [r["username"] for r in maintenance.refresh_devices(rows, current, AS_OF).collect()]
    assert names(replies) == ["dev1", "dev1"] and names(replies.filter("reply_id > 0")) == ["old"]
