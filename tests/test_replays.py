"""Replays and streams against brute-force definitions: run the polled job at every run time."""

from __future__ import annotations

import glob
import os
import tempfile
from datetime import timedelta

import duckdb

from abonent.operators import billing, network
from abonent.plans import network_jobs
from abonent.sources.tables import Tables
from tests.fixtures import ts


def _duck(data_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(f"{data_dir}/sf0.01/*.parquet"):
        con.execute(f"CREATE VIEW {os.path.basename(path)[:-8]} AS SELECT * FROM '{path}'")
    return con


def test_notice_backfill_equals_each_run(spark, data_dir):
    sf = f"{data_dir}/sf0.01"
    t = Tables(spark, sf)
    start, end = ts("2025-02-28 23:40:00"), ts("2025-03-01 00:00:00")
    got = {(r["kind"], r["run_at"].replace(tzinfo=None), r["uid"], r["sms_tel"])
           for r in network_jobs.notice_backfill(spark, sf, start=start, end=end).collect()}
    want = set()
    for k in range(20 * 4):
        at = start + timedelta(seconds=15 * k)
        stamp = at.replace(tzinfo=None)
        for r in network.subscriber_logins(t.users, t.logs_auth_cabinet, at).collect():
            want.add(("login", stamp, r["uid"], r["sms_tel"]))
        if k % 4 == 0:
            for r in network.boost_notices(t.users, t.bugh_uslugi_stat, at).collect():
                want.add(("boost", stamp, r["uid"], r["sms_tel"]))
            for r in billing.discount_removals(t.users, t.logs, at).collect():
                want.add(("discount", stamp, r["uid"], r["sms_tel"]))
    assert got == want and {k for k, *_ in want} >= {"login"}
