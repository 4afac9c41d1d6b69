"""Replaying a polled check over a period in one plan.

A job polled every ``w`` seconds with a look-back of ``w`` sees an event at
time ``e`` in exactly one run: the run at ``t = ceil(e / w) * w``. A check
that also demands silence in the band ``(t - k*w, t - w)`` before the run
only needs, per key, the previous one or two runs that had events. Events
are first reduced to one row per (key, run) — a hot key collapses map-side —
and a window per key over those small rows applies the quiet test.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def run_index(ts_name: str, seconds: int) -> Column:
    """Index r of the run at t_r = r * w whose look-back (t_r - w, t_r] holds the instant."""
    step = seconds * 1_000_000
    return F.expr(f"(unix_micros(`{ts_name}`) + {step - 1}) div {step}")


def run_time(run: Column, seconds: int) -> Column:
    return F.timestamp_seconds(run * seconds)


def event_runs(events: DataFrame, key: str, ts_name: str, seconds: int) -> DataFrame:
    """One row per (key, run) with events; ``_inner`` is false when every event of
    the run sits exactly on the run time (so the next run's quiet band excludes it)."""
    step = seconds * 1_000_000
    per = events.select(key, run_index(ts_name, seconds).alias("run"), F.unix_micros(ts_name).alias("_us"))
    return per.groupBy(key, "run").agg(F.bool_or(F.col("_us") != F.col("run") * step).alias("_inner"))


def quiet_runs(runs: DataFrame, key: str, band: int) -> DataFrame:
    """(key, run) rows whose key had no event in ``(t - band*w, t - w)`` before the run."""
    by_key = Window.partitionBy(key).orderBy("run")
    hist = runs.select(
        key, "run",
        F.lag("run", 1).over(by_key).alias("_p1"),
        F.lag("run", 2).over(by_key).alias("_p2"),
        F.lag("_inner", 1).over(by_key).alias("_i1"),
    )
    r = F.col("run")
    edge_only_prev = (F.col("_p1") == r - 1) & ~F.col("_i1")
    busy = (
        F.col("_p1").isNotNull() & (F.col("_p1") >= r - band + 1) & ~edge_only_prev
    ) | (edge_only_prev & F.col("_p2").isNotNull() & (F.col("_p2") >= r - band + 1))
    return hist.filter(~busy).select(key, "run")


def first_run(moment_seconds: int, seconds: int) -> int:
    """The first run index with t >= the moment."""
    return -(-moment_seconds // seconds)
