"""Access and network events: login notices, outages, boosts and router plans.

Router and session listings are tables; a router command becomes a row of a
removal or firewall plan. Per-key selections use partially aggregated
``min``/``max`` over structs rather than windows, so a hot key (a device
that reconnects every few seconds) collapses map-side before any shuffle.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from abonent.functions.text import has_text
from abonent.functions.timebands import (
    DEFAULT_ZONE, between, instant, local_ts, ts_lit, within, within_inclusive,
)
from abonent.operators.replay import event_runs, first_run, quiet_runs, run_index, run_time

BOOST = 3


def login_key(col: Column | str) -> Column:
    """Logins match after lower-casing and removing trailing spaces."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.regexp_replace(c, " +$", ""))


def allowed_logins(auth: DataFrame) -> DataFrame:
    return auth.filter(F.col("auth_type") == "allowed")


def subscriber_logins(
    users: DataFrame, auth: DataFrame, as_of,
    window: timedelta = timedelta(seconds=15), quiet: timedelta = timedelta(minutes=20),
) -> DataFrame:
    """Subscribers who just signed in after a quiet period; one row per phone, lowest uid."""
    ok = allowed_logins(auth)
    recent = ok.filter(within("auth_date", as_of, window)).select(login_key("login").alias("_key")).distinct()
    earlier = ok.filter(between("auth_date", as_of, quiet, window)).select(
        login_key("login").alias("_key")
    ).distinct()
    subs = users.filter(has_text("sms_tel") & F.col("user").isNotNull()).select(
        "uid", "sms_tel", login_key("user").alias("_key")
    )
    hit = subs.join(recent, "_key", "left_semi").join(earlier, "_key", "left_anti")
    return hit.groupBy("sms_tel").agg(F.min("uid").alias("uid"))


def staff_logins(
    staff: DataFrame, auth: DataFrame, as_of, window: timedelta = timedelta(seconds=15)
) -> DataFrame:
    """Staff with a phone and an allowed admin login in the window; one row per staff id."""
    logged = allowed_logins(auth).filter(within("auth_date", as_of, window)).select("stuffid")
    return staff.filter(has_text("phone_mob")).join(logged, "stuffid", "left_semi").select(
        "stuffid", "phone_mob"
    )


# --- outages -------------------------------------------------------------------

def _far_future() -> Column:
    return F.lit("9999-12-31T00:00:00+00:00").cast("timestamp")


def newly_offline(users: DataFrame, sessions: DataFrame, as_of, window: timedelta = timedelta(minutes=10)) -> DataFrame:
    """Subscribers not online at ``as_of`` who stopped in the last window and not in the nine before.

    One aggregate per ``uid`` over the sessions that can matter yields all
    three flags; a stop exactly ``window`` ago is in neither band.
    """
    now = instant(as_of)
    stop, start = F.col("acctstoptime"), F.col("acctstarttime")
    relevant = sessions.filter(
        F.col("uid").isNotNull() & (stop.isNull() | (stop > ts_lit(now - 10 * window)))
    )
    flags = relevant.groupBy("uid").agg(
        F.bool_or(within(stop, now, window)).alias("_recent"),
        F.bool_or(between(stop, now, 10 * window, window)).alias("_earlier"),
        F.bool_or((start <= ts_lit(now)) & (stop.isNull() | (stop > ts_lit(now)))).alias("_online"),
    )
    dropped = flags.filter(F.col("_recent") & ~F.col("_earlier") & ~F.col("_online"))
    return dropped.join(users.select("uid"), "uid", "left_semi").select("uid")


def mass_outage(
    users: DataFrame, sessions: DataFrame, as_of,
    window: timedelta = timedelta(minutes=10), threshold: int = 10,
) -> DataFrame:
    """How many subscribers dropped together; one row only at or above ``threshold``."""
    n = newly_offline(users, sessions, as_of, window).agg(F.count(F.lit(1)).alias("offline"))
    return n.filter(F.col("offline") >= threshold)


def outage_history(
    users: DataFrame, sessions: DataFrame, start, end,
    window: timedelta = timedelta(minutes=10), threshold: int = 10,
    zone: str = DEFAULT_ZONE, hours: tuple[int, int] = (8, 23),
) -> DataFrame:
    """Every scheduled outage check in ``[start, end)`` that would have raised an alert.

    Equivalent to running ``mass_outage`` at each run time, but computed in
    one plan: stops are reduced to (uid, run) rows and tested for a quiet
    history, and a running maximum of session stop times per start run tells
    whether the subscriber was still online at the run.
    """
    w = int(window.total_seconds())
    t0, t1 = instant(start), instant(end)
    first = first_run(int(t0.timestamp()), w)
    last = first_run(int(t1.timestamp()), w) - 1
    if last < first:
        return users.sparkSession.createDataFrame([], "run_at timestamp, offline bigint")
    lo = datetime.fromtimestamp((first - 10) * w, t0.tzinfo)
    hi = datetime.fromtimestamp(last * w, t0.tzinfo)
    stop, begin = F.col("acctstoptime"), F.col("acctstarttime")
    keyed = sessions.filter(F.col("uid").isNotNull())

    stops = keyed.filter((stop > ts_lit(lo)) & (stop <= ts_lit(hi))).select("uid", "acctstoptime")
    quiet = quiet_runs(event_runs(stops, "uid", "acctstoptime", w), "uid", 10)
    r = F.col("run")
    local_hour = F.hour(local_ts(run_time(r, w), zone))
    cand = quiet.filter(
        (r >= first) & (r <= last) & (local_hour >= hours[0]) & (local_hour <= hours[1])
    ).join(users.select("uid"), "uid", "left_semi")

    # Online at run r: some session with start <= t_r still open after t_r, i.e. the
    # running maximum of stop times (open = far future) over start runs <= r exceeds t_r.
    opened = keyed.filter((begin <= ts_lit(hi)) & (stop.isNull() | (stop > ts_lit(t0 - window)))).select(
        "uid",
        F.greatest(run_index("acctstarttime", w), F.lit(first - 1)).alias("run"),
        F.coalesce(stop, _far_future()).alias("_until"),
    ).groupBy("uid", "run").agg(F.max("_until").alias("_until"))
    probes = cand.select("uid", "run", F.lit(None).cast("timestamp").alias("_until"), F.lit(1).alias("_probe"))
    merged = opened.withColumn("_probe", F.lit(0)).unionByName(probes)
    upto = Window.partitionBy("uid").orderBy("run", "_probe").rowsBetween(Window.unboundedPreceding, 0)
    swept = merged.withColumn("_reach", F.max("_until").over(upto)).filter(F.col("_probe") == 1)
    offline = swept.filter(F.col("_reach").isNull() | (F.col("_reach") <= run_time(r, w)))
    counts = offline.groupBy("run").agg(F.count(F.lit(1)).alias("offline"))
    return counts.filter(F.col("offline") >= threshold).select(
        run_time(F.col("run"), w).alias("run_at"), "offline"
    )


# --- boosts --------------------------------------------------------------------

def boost_started_uids(services: DataFrame, as_of, window: timedelta) -> DataFrame:
    return services.filter(
        (F.col("usluga") == BOOST) & within_inclusive("date_start", as_of, window)
    ).select("uid")


def boost_ended_uids(services: DataFrame, as_of, window: timedelta) -> DataFrame:
    return services.filter(
        (F.col("usluga") == BOOST) & (F.col("active") == 0) & within_inclusive("date_stop", as_of, window)
    ).select("uid")


def boost_notices(
    users: DataFrame, services: DataFrame, as_of, window: timedelta = timedelta(minutes=1)
) -> DataFrame:
    """Active subscribers with a phone whose boost just started; one row per uid."""
    u = users.filter((F.col("state") == 1) & has_text("sms_tel"))
    return u.join(boost_started_uids(services, as_of, window), "uid", "left_semi").select("uid", "sms_tel")


def boost_logins(users: DataFrame, uids: DataFrame) -> DataFrame:
    """Logins of active subscribers among ``uids``."""
    return users.filter(F.col("state") == 1).join(uids, "uid", "left_semi").select("user")


# --- routers ---------------------------------------------------------------------

def managed_routers(radnas: DataFrame, kind: str = "mikrotik") -> DataFrame:
    """Routers of one type with a usable name and login; the password is never read."""
    return radnas.filter(
        (F.col("nastype") == kind) & has_text("nasname") & has_text("naslogin")
    ).select("nasname", "naslogin")


def live_sessions(sessions: DataFrame) -> DataFrame:
    """Live router items from accounting: open sessions, one item per session id."""
    return sessions.filter(F.col("acctstoptime").isNull()).select(
        F.col("nasipaddress").alias("nasname"),
        F.col("acctuniqueid").alias("item_id"),
        F.col("username").alias("name"),
        F.col("acctstarttime").alias("_start"),
        F.col("radacctid").alias("_seq"),
    )


def session_resets(logins: DataFrame, items: DataFrame) -> DataFrame:
    """For each router and login, the live item with the lowest position only."""
    named = items.join(logins.select(F.col("user").alias("name")).distinct(), "name", "left_semi")
    first = named.groupBy("nasname", "name").agg(F.min(F.struct("_start", "_seq", "item_id")).alias("_f"))
    return first.select("nasname", F.col("_f.item_id").alias("item_id"), "name")


def session_flush(items: DataFrame) -> DataFrame:
    """Every live session on every router as a removal row."""
    return items.select("nasname", F.lit("session").alias("kind"), "item_id").distinct()


def queue_flush(sessions: DataFrame) -> DataFrame:
    """Every simple queue (one per router and open login) as a removal row."""
    return sessions.filter(F.col("acctstoptime").isNull()).select(
        F.col("nasipaddress").alias("nasname"), F.lit("queue").alias("kind"),
        F.col("username").alias("item_id"),
    ).distinct()


def firewall_plan(routers: DataFrame, items: DataFrame, networks: DataFrame) -> DataFrame:
    """Per router and allow-list tag: remove tagged rules and addresses, then add the standard set.

    Steps: 1-3 remove filter, nat and address items of the tag; 4-5 add the
    forward/accept rules on the source and destination lists; 6 add the
    srcnat/masquerade rule; 7 add one address per network. A full
    replacement, not a diff; every router gets every tag.
    """
    tags = networks.select("tag").filter(F.col("tag").isNotNull()).distinct()
    names = routers.select("nasname").distinct()
    every = F.lit(1).alias("_every")
    tagged = names.select("nasname", every).join(tags.select("tag", every), "_every").select("nasname", "tag")

    mine = items.join(names, "nasname", "left_semi")
    key = F.when(F.col("kind").isin("filter", "nat"), F.col("comment")).when(
        F.col("kind") == "address", F.col("list")
    )
    step = F.when(F.col("kind") == "filter", 1).when(F.col("kind") == "nat", 2).otherwise(3)
    removals = mine.withColumn("tag", key).join(tags, "tag", "left_semi").select(
        "nasname", "tag", step.alias("step"), F.lit("remove").alias("action"), "kind", "item_id",
        F.lit(None).cast("string").alias("attrs"),
    )

    tag = F.col("tag")

    def fwd(side: str) -> Column:
        return F.to_json(F.struct(
            F.lit("forward").alias("chain"), F.lit("accept").alias("action"), tag.alias("comment"),
            tag.alias(f"{side}-address-list"), F.lit("*0").alias("place-before"),
        ))

    nat = F.to_json(F.struct(
        F.lit("srcnat").alias("chain"), F.lit("masquerade").alias("action"), tag.alias("comment"),
        tag.alias("dst-address-list"), F.lit("*0").alias("place-before"),
    ))
    rules = F.array(
        F.struct(F.lit(4).alias("step"), F.lit("filter").alias("kind"), fwd("src").alias("attrs")),
        F.struct(F.lit(5).alias("step"), F.lit("filter").alias("kind"), fwd("dst").alias("attrs")),
        F.struct(F.lit(6).alias("step"), F.lit("nat").alias("kind"), nat.alias("attrs")),
    )
    added_rules = tagged.select("nasname", "tag", F.explode(rules).alias("_r")).select(
        "nasname", "tag", F.col("_r.step").alias("step"), F.lit("add").alias("action"),
        F.col("_r.kind").alias("kind"), F.lit(None).cast("string").alias("item_id"),
        F.col("_r.attrs").alias("attrs"),
    )
    added_nets = tagged.join(networks.select("tag", "cidr"), "tag").select(
        "nasname", "tag", F.lit(7).alias("step"), F.lit("add").alias("action"),
        F.lit("address").alias("kind"), F.lit(None).cast("string").alias("item_id"),
        F.to_json(F.struct(tag.alias("list"), F.col("cidr").alias("address"))).alias("attrs"),
    )
    return removals.unionByName(added_rules).unionByName(added_nets)
