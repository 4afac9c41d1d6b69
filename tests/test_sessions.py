"""Network sessions: odd accounting rows, and how much of the history the jobs shuffle."""

from __future__ import annotations

import re

from abonent.operators import sessions
from tests.fixtures import frame, ts

AS_OF = "2024-01-31T00:00:00Z"


def _plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def _session(key: int, start: str | None, stop: str | None = None, **kw) -> dict:
    row = dict(
        radacctid=key, acctuniqueid=f"s{key}", uid=1, username="ann", nasipaddress="10.0.0.1",
        acctstarttime=start and ts(start), acctstoptime=stop and ts(stop), acctinputoctets=10, acctoutputoctets=1,
    )
    return row | kw


def _stale(spark, rows: list[dict]) -> dict:
    found = sessions.stale_sessions(frame(spark, "radacct", rows), AS_OF)
    return {r["acctuniqueid"]: r["stop"] for r in found.selectExpr(
        "acctuniqueid", "date_format(acctstoptime, 'dd HH:mm') AS stop"
    ).collect()}


def test_an_open_session_ends_at_the_next_reconnection(spark):
    rows = [
        _session(1, "2024-01-01T10:00:00", "2024-01-01T11:00:00"),
        _session(2, "2024-01-02T10:00:00"),  # the first open one; the next start is on the same day
        _session(3, "2024-01-02T12:00:00", "2024-01-02T13:00:00", username="ANN  "),
        _session(4, "2024-01-03T10:00:00"),  # the next start is days later
        _session(5, "2024-01-03T10:00:00"),  # began at the same instant
        _session(6, "2024-01-09T08:00:00"),
        _session(6, "2024-01-09T08:00:00"),  # the row comes twice
        _session(7, "2024-02-09T08:00:00"),  # after the evaluation time
    ]
    assert _stale(spark, rows) == {"s2": "02 12:00", "s4": "09 08:00", "s5": "09 08:00"}


def test_sessions_without_login_router_or_start_are_never_stale(spark):
    later = "2024-01-05T10:00:00"
    rows = [row for i, kw in enumerate(({"username": None}, {"nasipaddress": None})) for row in (
        _session(10 + i, "2024-01-01T10:00:00", **kw), _session(20 + i, later, **kw)
    )]
    rows += [_session(30, None), _session(31, later), _session(32, later, nasipaddress="10.0.0.2")]
    assert _stale(spark, rows) == {}
    assert _stale(spark, []) == {}


def test_only_starts_from_the_first_open_session_on_are_compared(spark):
    plan = _plan(sessions.stale_sessions(frame(spark, "radacct", [_session(1, "2024-01-01T10:00:00")]), AS_OF))
    assert re.search(r"acctstarttime#\d+ >= _first#\d+", plan)


def _usage(spark, rows: list[dict]) -> dict:
    found = sessions.traffic_usage(frame(spark, "radacct", rows), AS_OF, "UTC").collect()
    return {(r["uid"], r["day"].day): (
        float(r["online_seconds"]), r["sessions"], int(r["octets_in"]), int(r["octets_out"])
    ) for r in found}


def test_usage_of_overlapping_repeated_and_odd_sessions(spark):
    most = 2**63 - 1
    rows = [
        _session(1, "2024-01-01T10:00:00", "2024-01-01T12:00:00"),
        _session(2, "2024-01-01T10:00:00", "2024-01-01T12:00:00"),  # at the same time
        _session(2, "2024-01-01T10:00:00", "2024-01-01T12:00:00"),  # the row comes twice
        _session(3, "2024-01-01T10:30:00", "2024-01-01T11:00:00", acctinputoctets=None),  # within another
        _session(4, "2024-01-01T23:00:00", "2024-01-03T00:00:00"),  # an end at midnight is on the new day
        _session(5, "2024-01-05T10:00:00", "2024-01-05T10:00:00", acctinputoctets=most),
        _session(6, "2024-01-05T11:00:00", "2024-01-05T11:00:01", acctinputoctets=most),  # beyond 64 bits
        _session(7, "2024-01-30T23:59:00", uid=2),  # still open
        _session(8, "2024-01-06T10:00:00", "2024-01-06T09:00:00"),  # stops before it starts
        _session(9, "2024-01-07T10:00:00", uid=None), _session(10, None, "2024-01-08T10:00:00"),
    ]
    assert _usage(spark, rows) == {
        (1, 1): (3 * 3600, 3, 20, 3), (1, 2): (86400, 0, 0, 0), (1, 3): (0, 1, 10, 1),
        (1, 5): (1, 2, 2 * most, 2), (2, 30): (60, 0, 0, 0), (2, 31): (0, 1, 10, 1),
    }
    assert _usage(spark, []) == {}


def test_usage_is_shuffled_once_by_session_and_once_by_day(spark):
    usage = sessions.traffic_usage(frame(spark, "radacct", [_session(1, "2024-01-01T10:00:00")]), AS_OF)
    plan = usage._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"\bExchange\b", plan)) == 2
