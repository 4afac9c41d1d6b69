"""Snapshots kept in parts: a run writes only the parts whose rows changed."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from abonent.plans import billing_jobs, network_jobs, ticket_jobs
from abonent.plans.outputs import write_snapshot
from abonent.sources.tables import latest_version

COLUMNS = "id long, name string, tags array<long>"


def _files(path: str) -> dict[str, set[str]]:
    """The data files of each part."""
    return {
        part: {f for f in os.listdir(f"{path}/{part}") if f.endswith(".parquet")}
        for part in os.listdir(path) if part.startswith("part=")
    }


def _rewritten(before: dict, after: dict) -> set[str]:
    return {part for part in after if after[part] != before.get(part)}


def _rows(spark, path: str) -> list[tuple]:
    return sorted(map(tuple, spark.read.parquet(path).drop("part").collect()), key=repr)


@pytest.fixture()
def people():
    return [(i, f"n{i}", [i]) for i in range(-5, 95)] + [(None, "no id", None), (2**60, None, [1])]


def _write(spark, scratch, rows) -> str:
    return write_snapshot(spark, scratch, "people", spark.createDataFrame(rows, COLUMNS), "id", 10)


@pytest.mark.parametrize(
    ("old", "new", "part"),
    [
        ((42, "n42", [42]), (42, "other", [42]), 4),
        ((42, "n42", [42]), (42, "n42", [42, None]), 4),
        ((-3, "n-3", [-3]), (-3, None, [-3]), -1),
        ((None, "no id", None), (None, "still none", None), "__HIVE_DEFAULT_PARTITION__"),
        ((95, None, None), (95, "added", None), 9),
        ((300, None, None), (300, "in a part of its own", None), 30),
    ],
)
def test_one_changed_row_rewrites_its_part(spark, scratch, people, old, new, part):
    path = _write(spark, scratch, people)
    before = _files(path)
    changed = [r for r in people if r != old] + [new]
    assert _write(spark, scratch, changed) == path
    assert _rewritten(before, _files(path)) == {f"part={part}"}
    assert _rows(spark, path) == sorted(changed, key=repr)


def test_equal_rows_in_another_order_write_nothing(spark, scratch, people):
    path = _write(spark, scratch, people)
    before = _files(path)
    assert _write(spark, scratch, people[::-1]) == path and _files(path) == before


def test_removed_rows_go(spark, scratch, people):
    path = _write(spark, scratch, people)
    some = [r for r in people if r[0] != 7]
    assert _write(spark, scratch, some) == path and _rows(spark, path) == sorted(some, key=repr)
    without_a_part = [r for r in some if r[0] is None or r[0] // 10 != 3]
    new_path = _write(spark, scratch, without_a_part)
    assert new_path != path and _rows(spark, new_path) == sorted(without_a_part, key=repr)
    assert _rows(spark, _write(spark, scratch, [])) == []


def test_a_lost_part_is_written_again(spark, scratch, people):
    """A run that died while it replaced a part leaves the part missing."""
    path = _write(spark, scratch, people)
    os.rename(f"{path}/part=4", f"{scratch}/lost")
    assert _write(spark, scratch, people) == path and _rows(spark, path) == sorted(people, key=repr)


def test_closing_tickets_leaves_other_parts_alone(spark, data_dir, scratch):
    sf, ids = f"{data_dir}/sf0.01", 20
    ticket_jobs.run_ticket_transition(spark, sf, scratch, "start", part_ids=ids)
    path = latest_version(spark, f"{scratch}/tickets_tickets")
    before = _files(path)
    closed = {r["ticketid"] for r in ticket_jobs.run_ticket_transition(spark, sf, scratch, "close", part_ids=ids).collect()}
    assert latest_version(spark, f"{scratch}/tickets_tickets") == path
    assert closed and _rewritten(before, _files(path)) == {f"part={i // ids}" for i in closed} < set(before)
    whole = f"{scratch}/whole"
    for which in ("start", "close"):
        ticket_jobs.run_ticket_transition(spark, sf, whole, which)
    assert _rows(spark, path) == _rows(spark, latest_version(spark, f"{whole}/tickets_tickets"))


def test_subscribers_and_sessions_in_parts_equal_whole_versions(spark, data_dir, scratch):
    sf = f"{data_dir}/sf0.001"
    for out, part_ids in (("whole", None), ("parts", 50), ("parts", 50)):
        billing_jobs.run_billing_day_shift(spark, sf, f"{scratch}/{out}", part_ids=part_ids)
        network_jobs.run_stale_sessions(spark, sf, f"{scratch}/{out}", part_ids=part_ids)
    for name in ("users", "radacct"):
        whole, parts = (spark.read.parquet(latest_version(spark, f"{scratch}/{o}/{name}")) for o in ("whole", "parts"))
        parts = parts.select(*whole.columns)
        assert whole.count() == parts.count() and whole.exceptAll(parts).isEmpty()
