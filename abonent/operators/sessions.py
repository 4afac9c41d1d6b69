"""Network-session accounting: usage per subscriber and day, and sessions left open by mistake.

Accounting rows that share ``acctuniqueid`` are one session, described by the
row with the highest ``radacctid``.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from abonent.functions.timebands import DEFAULT_ZONE, local_ts, ts_lit
from abonent.operators.network import login_key
from abonent.operators.running import day_slot, earlier_max

LOGIN_PARTS = 16  # parts in which the starts of one login are compared with its first open session


def sessions_once(radacct: DataFrame, *columns: str) -> DataFrame:
    """One row per session: ``acctuniqueid``, ``radacctid`` and ``columns`` of its last record."""
    last = F.max(F.struct("radacctid", *columns)).alias("_s")
    return radacct.groupBy("acctuniqueid").agg(last).select("acctuniqueid", "_s.*")


def router_outages(
    radacct: DataFrame, as_of, window: timedelta = timedelta(minutes=10), threshold: int = 10, share: float = 0.2
) -> DataFrame:
    """Windows in which an access router cut off many of its subscribers, and what became of them.

    Subscribers are judged at window bounds only, so sessions that one starts between
    two bounds count as one, which lasts to their latest stop. No session is compared
    with another: the rows of a subscriber or router are read once in order of time,
    and there are at most a few per window, however many sessions there are.
    """
    w, now = int(window.total_seconds()) * 1_000_000, ts_lit(as_of)
    micros, forever = F.unix_micros, F.lit(1 << 62)

    def bound(at):
        """The first window bound at or after an instant."""
        return F.ceil(F.col(at) / w).cast("long") * w

    sessions = sessions_once(radacct, "uid", "nasipaddress", "acctstarttime", "acctstoptime").filter(
        F.col("uid").isNotNull() & (F.col("acctstarttime") <= now)
        & (F.col("acctstoptime").isNull() | (F.col("acctstoptime") >= F.col("acctstarttime")))
    ).select(
        "uid", "nasipaddress", micros("acctstarttime").alias("start"),
        F.coalesce(micros("acctstoptime"), forever).alias("stop"),
    ).withColumns({"since": bound("start"), "until": bound("stop")})
    seen = sessions.filter(F.col("since") < F.col("until")).select("nasipaddress", "uid", "since", "until")

    # Offline at a bound: all that began before it has stopped, and the next start is later.
    in_time = Window.partitionBy("uid").orderBy("since")
    away = sessions.groupBy("uid", "since").agg(F.min("start").alias("start"), F.max("stop").alias("stop")).select(
        "uid", F.max("stop").over(in_time).alias("_left"), F.lead("start").over(in_time).alias("_back")
    ).withColumn("until", bound("_left")).filter(
        (F.col("until") <= micros(now)) & (F.col("_back").isNull() | (F.col("_back") > F.col("until")))
    )
    lost = (F.coalesce("_back", micros(now)) - F.col("_left")).cast("decimal(38,0)")
    cut = seen.drop("since").join(away, ["uid", "until"]).distinct().groupBy(
        "nasipaddress", (F.col("until") - w).alias("s")
    ).agg(
        F.count(F.lit(1)).alias("dropped"), F.count("_back").alias("returned"), F.sum(lost).alias("_lost")
    ).filter((F.col("dropped") >= threshold) & F.col("nasipaddress").isNotNull())

    # Online: one more from the bound at which a subscriber is first seen, one less from the first without them.
    earlier = Window.partitionBy("nasipaddress", "uid").orderBy("since").rowsBetween(Window.unboundedPreceding, -1)
    stays = seen.groupBy("nasipaddress", "uid", "since").agg(F.max("until").alias("until")).withColumn(
        "since", F.greatest("since", F.max("until").over(earlier))
    ).filter(F.col("since") < F.col("until"))
    begun = F.struct(F.col("since").alias("s"), F.lit(1).alias("step"))
    over = F.struct(F.col("until").alias("s"), F.lit(-1).alias("step"))
    steps = stays.select("nasipaddress", F.explode(F.array(begun, over)).alias("_c")).groupBy(
        "nasipaddress", F.col("_c.s").alias("s")
    ).agg(F.sum("_c.step").alias("_step"))
    online = F.sum("_step").over(Window.partitionBy("nasipaddress").orderBy("s"))
    return steps.unionByName(cut, allowMissingColumns=True).withColumn("online", online).filter(
        F.col("dropped") >= share * F.col("online")
    ).select(
        "nasipaddress", F.timestamp_micros("s").alias("window_start"), "online", "dropped", "returned",
        (F.col("_lost") * F.lit("0.000001").cast("decimal(7,6)")).cast("decimal(38,6)").alias("lost_seconds"),
    )


def stale_sessions(radacct: DataFrame, as_of) -> DataFrame:
    """Open sessions whose login has since reconnected to the same router, with that later start as stop time."""
    fields = ("uid", "username", "nasipaddress", "acctstarttime", "acctstoptime")
    started = sessions_once(radacct, *fields).filter(F.col("acctstarttime") <= ts_lit(as_of)).withColumn(
        "_login", login_key("username")
    )
    open_ = started.filter(F.col("acctstoptime").isNull()).drop("acctstoptime")
    # Most logins have at most their newest session open; what began before the first open one ends none.
    # Each login is compared in parts, so that one with very many sessions doesn't stay in one task.
    first = open_.groupBy("_login", "nasipaddress").agg(F.min("acctstarttime").alias("_first")).withColumn(
        "_part", F.explode(F.sequence(F.lit(0), F.lit(LOGIN_PARTS - 1)))
    )
    slot = -F.unix_date(day_slot("acctstarttime"))
    # The starts are read twice below; with the slots checked here, both readers share one shuffle.
    starts = started.filter(slot.isNotNull()).withColumn(
        "_part", F.pmod(F.xxhash64("acctstarttime"), F.lit(LOGIN_PARTS)).cast("int")
    ).join(first, ["_login", "nasipaddress", "_part"]).filter(F.col("acctstarttime") >= F.col("_first")).select(
        "_login", "nasipaddress", "acctstarttime"
    ).distinct().withColumn("_back", -F.unix_micros("acctstarttime"))
    # Ordered by falling start, the greatest negated start so far is the next reconnection.
    following = earlier_max(starts, ["_login", "nasipaddress"], ["_back"], F.col("_back"), slot, "_next").filter(
        F.col("_next").isNotNull()
    ).drop("_back")
    return open_.join(following, ["_login", "nasipaddress", "acctstarttime"]).select(
        "acctuniqueid", "radacctid", "uid", "username", "nasipaddress", "acctstarttime",
        F.timestamp_micros(-F.col("_next")).alias("acctstoptime"),
    )


def close_stale_sessions(radacct: DataFrame, stale: DataFrame) -> DataFrame:
    """The next accounting table: every record of a stale session takes its stop time."""
    stops = stale.select("acctuniqueid", F.col("acctstoptime").alias("_stop"))
    closed = radacct.join(stops, "acctuniqueid", "left")
    return closed.withColumn("acctstoptime", F.coalesce("_stop", "acctstoptime")).select(*radacct.columns)


def traffic_usage(radacct: DataFrame, as_of, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Online time, ended sessions and traffic per subscriber and local day.

    Overlapping sessions count once, sessions across midnight are split, and
    traffic belongs to the day on which the session ended. Open sessions last
    to ``as_of``; sessions that stop before they start are left out.
    """
    now, start = ts_lit(as_of), F.col("acctstarttime")
    fields = ("uid", "acctstarttime", "acctstoptime", "acctinputoctets", "acctoutputoctets")
    lasted = sessions_once(radacct, *fields).filter(F.col("uid").isNotNull() & (start <= now)).withColumn(
        "_end", F.least(F.coalesce("acctstoptime", now), now)
    ).filter(F.col("_end") >= start)
    last_day = F.to_date(local_ts("_end", zone))
    days = lasted.withColumn("_last", last_day).withColumn(
        "day", F.explode(F.sequence(F.to_date(local_ts("acctstarttime", zone)), F.col("_last")))
    )

    def midnight(day):
        return F.to_utc_timestamp(day.cast("timestamp"), zone)

    ended = F.col("day") == F.col("_last")
    pieces = days.select(
        "uid", "day",
        F.unix_micros(F.greatest(start, midnight(F.col("day")))).alias("_from"),
        F.unix_micros(F.least(F.col("_end"), midnight(F.date_add("day", 1)))).alias("_to"),
        ended.cast("long").alias("_ended"),
        F.when(ended, F.col("acctinputoctets")).alias("_in"),
        F.when(ended, F.col("acctoutputoctets")).alias("_out"),
    )
    # Pieces end at midnight, so no day needs anything from the days before it.
    reached = earlier_max(pieces, ["uid", "day"], ["_from", "_to"], F.col("_to"), None, "_reached")
    fresh = F.greatest(F.lit(0), F.col("_to") - F.greatest("_from", "_reached"))
    whole_day = Window.partitionBy("uid", "day")

    def total(column, kind="long"):
        return F.sum(column.cast(kind)).over(whole_day)

    def octets(name):
        return F.coalesce(total(F.col(name), "decimal(20,0)"), F.lit(0)).cast("decimal(38,0)")

    # The rows lie in order of days by now, so windows sum them without a table of all days in memory.
    # Only the first piece of a day has none before it: it stands for the day.
    seconds = total(fresh).cast("decimal(24,0)") * F.lit("0.000001").cast("decimal(6,6)")
    return reached.select(
        "uid", "day", "_reached",
        seconds.cast("decimal(18,6)").alias("online_seconds"),
        total(F.col("_ended")).alias("sessions"),
        octets("_in").alias("octets_in"),
        octets("_out").alias("octets_out"),
    ).filter(F.col("_reached").isNull()).drop("_reached")
