"""Login, outage, boost and router jobs over a folder of landed tables."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from abonent.operators import attacks, billing, messaging, network, sessions
from abonent.operators.replay import event_runs, first_run, quiet_runs, run_index, run_time
from abonent.functions.text import has_text
from abonent.functions.timebands import instant, ts_lit
from abonent.plans.defaults import AS_OF, ZONE
from abonent.plans.outputs import append_output, write_snapshot
from abonent.session import prepare
from abonent.sources.tables import Tables

HISTORY_START = datetime(2025, 1, 1, tzinfo=timezone.utc)


def subscriber_login_notices(
    spark: SparkSession, tables_dir: str, as_of=AS_OF,
    window: timedelta = timedelta(seconds=15), quiet: timedelta = timedelta(minutes=20),
) -> DataFrame:
    """Subscribers who just signed in after a quiet period, one row per phone."""
    t = Tables(prepare(spark), tables_dir)
    return network.subscriber_logins(t.users, t.logs_auth_cabinet, as_of, window, quiet).select("sms_tel", "uid")


def mass_outage_alert(
    spark: SparkSession, tables_dir: str, as_of=AS_OF,
    window: timedelta = timedelta(minutes=10), threshold: int = 10,
) -> DataFrame:
    """Subscribers who dropped offline together in the last window, at or above the threshold."""
    t = Tables(prepare(spark), tables_dir)
    return network.mass_outage(t.users, t.radacct, as_of, window, threshold)


def outage_history(
    spark: SparkSession, tables_dir: str, start=HISTORY_START, end=AS_OF,
    window: timedelta = timedelta(minutes=10), threshold: int = 10, zone: str = ZONE,
) -> DataFrame:
    """Every ten-minute outage check over the period that would have alerted."""
    t = Tables(prepare(spark), tables_dir)
    return network.outage_history(t.users, t.radacct, start, end, window, threshold, zone)


def boost_notices(
    spark: SparkSession, tables_dir: str, as_of=AS_OF, window: timedelta = timedelta(minutes=1)
) -> DataFrame:
    """Active subscribers whose speed boost just started."""
    t = Tables(prepare(spark), tables_dir)
    return network.boost_notices(t.users, t.bugh_uslugi_stat, as_of, window)


def boost_start_resets(
    spark: SparkSession, tables_dir: str, as_of=AS_OF, window: timedelta = timedelta(minutes=1)
) -> DataFrame:
    """Live router sessions to drop for subscribers whose boost just began."""
    t = Tables(prepare(spark), tables_dir)
    logins = network.boost_logins(t.users, network.boost_started_uids(t.bugh_uslugi_stat, as_of, window))
    return network.session_resets(logins, network.live_sessions(t.radacct))


def boost_end_resets(
    spark: SparkSession, tables_dir: str, as_of=AS_OF, window: timedelta = timedelta(minutes=7)
) -> DataFrame:
    """Live router sessions to drop for subscribers whose boost just ended."""
    t = Tables(prepare(spark), tables_dir)
    logins = network.boost_logins(t.users, network.boost_ended_uids(t.bugh_uslugi_stat, as_of, window))
    return network.session_resets(logins, network.live_sessions(t.radacct))


def session_flush(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every live session on every router as a removal row."""
    t = Tables(prepare(spark), tables_dir)
    return network.session_flush(network.live_sessions(t.radacct))


def queue_flush(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every simple queue on every router as a removal row."""
    t = Tables(prepare(spark), tables_dir)
    return network.queue_flush(t.radacct)


def stale_sessions(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """Sessions still marked online although their login has reconnected to the same router."""
    t = Tables(prepare(spark), tables_dir)
    return sessions.stale_sessions(t.radacct, as_of)


def run_stale_sessions(
    spark: SparkSession, tables_dir: str, out_dir: str, as_of=AS_OF, part_ids: int | None = None
) -> str:
    """Write the next accounting table, in which stale sessions have a stop time; returns its path.

    It is a new version, or with ``part_ids`` only the changed parts (see ``write_snapshot``).
    """
    t = Tables(prepare(spark), tables_dir)
    rows = sessions.close_stale_sessions(t.radacct, sessions.stale_sessions(t.radacct, as_of))
    return write_snapshot(spark, out_dir, "radacct", rows, "radacctid", part_ids)


def router_outages(
    spark: SparkSession, tables_dir: str, as_of=AS_OF, window: timedelta = timedelta(minutes=10), threshold: int = 10,
    share: float = 0.2,
) -> DataFrame:
    """Which router failed when, how many subscribers it cut off, and the online time they lost."""
    t = Tables(prepare(spark), tables_dir)
    return sessions.router_outages(t.radacct, as_of, window, threshold, share)


def traffic_usage(spark: SparkSession, tables_dir: str, as_of=AS_OF, zone: str = ZONE) -> DataFrame:
    """Online time, sessions and traffic per subscriber and local day."""
    t = Tables(prepare(spark), tables_dir)
    return sessions.traffic_usage(t.radacct, as_of, zone)


def login_attacks(
    spark: SparkSession, tables_dir: str, as_of=AS_OF, gap: timedelta = timedelta(minutes=10), threshold: int = 3
) -> DataFrame:
    """Cabinet accounts under password guessing, and whether a login then succeeded."""
    t = Tables(prepare(spark), tables_dir)
    return attacks.login_attacks(t.users, t.logs_auth_cabinet, as_of, gap, threshold)


def run_login_attack_warnings(spark: SparkSession, tables_dir: str, out_dir: str, as_of=AS_OF) -> DataFrame:
    """Append one outbox warning per series of guesses to subscribers with a phone; a re-run adds none."""
    users = Tables(prepare(spark), tables_dir).users.filter(has_text("sms_tel")).select("uid", "sms_tel")
    warned = login_attacks(spark, tables_dir, as_of).join(users, "uid")
    rows = messaging.build_outbox(warned, "attack", messaging.templates_frame(spark), F.col("started_at"), as_of)
    return append_output(spark, out_dir, "outbox", rows, ["message_key"])


def notice_backfill(
    spark: SparkSession, tables_dir: str, start=None, end=AS_OF, zone: str = ZONE,
    login_quiet: timedelta = timedelta(minutes=20),
) -> DataFrame:
    """Every notice the polled jobs should have sent over a past period.

    Boost and discount notices run every minute, login notices every 15
    seconds. Each event maps to the run(s) whose look-back holds it, so the
    whole period is one plan rather than one job per run.
    """
    t = Tables(prepare(spark), tables_dir)
    t1 = instant(end)
    t0 = instant(start) if start is not None else t1 - timedelta(days=1)
    s0, s1 = int(t0.timestamp()), int(t1.timestamp())
    users = t.users

    def in_period(run, w):
        return (run >= first_run(s0, w)) & (run <= first_run(s1, w) - 1)

    # Boosts: look-back [t - 60s, t], so a start exactly on a minute is seen by two runs.
    boosts = t.bugh_uslugi_stat.filter(
        (F.col("usluga") == network.BOOST) & F.col("date_start").isNotNull()
        & (F.col("date_start") >= ts_lit(t0 - timedelta(minutes=1))) & (F.col("date_start") <= ts_lit(t1))
    ).select("uid", run_index("date_start", 60).alias("_r"), F.unix_micros("date_start").alias("_us"))
    boost_runs = boosts.select(
        "uid", F.explode(F.array_distinct(F.array(
            F.col("_r"), F.when(F.col("_us") == F.col("_r") * 60_000_000, F.col("_r") + 1).otherwise(F.col("_r"))
        ))).alias("run")
    ).filter(in_period(F.col("run"), 60)).distinct()
    boost_rows = boost_runs.join(
        users.filter((F.col("state") == 1) & has_text("sms_tel")).select("uid", "sms_tel"), "uid"
    ).select(F.lit("boost").alias("kind"), run_time(F.col("run"), 60).alias("run_at"), "uid", "sms_tel")

    removed = billing.discount_removal_changes(
        t.logs.filter((F.col("date") > ts_lit(t0 - timedelta(minutes=1))) & (F.col("date") <= ts_lit(t1)))
    ).select("uid", run_index("date", 60).alias("run")).filter(in_period(F.col("run"), 60)).distinct()
    discount_rows = removed.join(users.filter(has_text("sms_tel")).select("uid", "sms_tel"), "uid").select(
        F.lit("discount").alias("kind"), run_time(F.col("run"), 60).alias("run_at"), "uid", "sms_tel"
    )

    band = int(login_quiet.total_seconds()) // 15
    logins = network.allowed_logins(t.logs_auth_cabinet).filter(
        (F.col("auth_date") > ts_lit(t0 - login_quiet)) & (F.col("auth_date") <= ts_lit(t1))
    ).select(network.login_key("login").alias("_key"), "auth_date")
    quiet = quiet_runs(event_runs(logins, "_key", "auth_date", 15), "_key", band).filter(
        in_period(F.col("run"), 15)
    )
    subs = users.filter(has_text("sms_tel")).select("uid", "sms_tel", network.login_key("user").alias("_key"))
    login_rows = quiet.join(subs, "_key").groupBy("run", "sms_tel").agg(F.min("uid").alias("uid")).select(
        F.lit("login").alias("kind"), run_time(F.col("run"), 15).alias("run_at"), "uid", "sms_tel"
    )
    return boost_rows.unionByName(discount_rows).unionByName(login_rows)
