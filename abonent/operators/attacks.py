"""Password guessing against subscriber cabinets."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from abonent.functions.timebands import ts_lit
from abonent.operators.network import allowed_logins, login_key
from abonent.operators.running import day_slot, earlier_max


def login_attacks(
    users: DataFrame, auth: DataFrame, as_of, gap: timedelta = timedelta(minutes=10), threshold: int = 3
) -> DataFrame:
    """Series of denied logins of a subscriber, and whether a login succeeded during or just after one.

    Attempts at most ``gap`` apart form a series; equal attempts (time and
    address) count once. Series are found per login and then given to every
    subscriber with that login, in any letter case.
    """
    known = auth.filter(F.col("auth_date") <= ts_lit(as_of)).withColumn("_key", login_key("login")).filter(
        F.col("_key") != ""
    )
    tries = known.filter(F.col("auth_type") == "denied").select("_key", "auth_date", "ip").distinct()
    micros, width = F.unix_micros("auth_date"), int(gap.total_seconds() * 1_000_000)
    times = tries.groupBy("_key", "auth_date").agg(F.count(F.lit(1)).alias("_tries"))
    slot = day_slot("auth_date")
    spaced = earlier_max(times, ["_key"], ["auth_date"], micros, slot, "_previous")
    begins = F.col("_previous").isNull() | (micros - F.col("_previous") > width)
    opened = spaced.withColumn("_begin", F.when(begins, F.col("auth_date")))
    series = earlier_max(opened, ["_key"], ["auth_date"], F.col("_begin"), slot, "_series").select(
        "_key", "auth_date", F.coalesce("_begin", "_series").alias("started_at")
    )
    found = tries.join(series, ["_key", "auth_date"]).groupBy("_key", "started_at").agg(
        F.max("auth_date").alias("ended_at"), F.count(F.lit(1)).alias("attempts"),
        F.count_distinct("ip").alias("addresses"),
    ).filter(F.col("attempts") >= threshold)

    # A login succeeded if the last one up to ended_at + gap is not before started_at.
    until = F.timestamp_micros(F.unix_micros("ended_at") + width)
    logins = allowed_logins(known).select(
        "_key", F.col("auth_date").alias("_at"), F.col("auth_date").alias("_login"), F.lit(0).alias("_probe")
    ).distinct()
    probes = found.withColumn("_at", until).withColumn("_probe", F.lit(1))
    merged = probes.unionByName(logins, allowMissingColumns=True)
    judged = earlier_max(merged, ["_key"], ["_at", "_probe"], F.col("_login"), day_slot("_at"), "_last").filter(
        F.col("_probe") == 1
    )
    entered = F.coalesce(F.col("_last") >= F.col("started_at"), F.lit(False))
    owners = users.select("uid", login_key("user").alias("_key"))
    return judged.withColumn("entered", entered).join(owners, "_key").select(
        "uid", "started_at", "ended_at", "attempts", "addresses", "entered"
    )
