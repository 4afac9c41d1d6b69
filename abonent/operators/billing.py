"""Rating subscribers and selecting reminder audiences.

All money is exact decimal and rounded once, half away from zero. The chain
is ``discount_profile -> monthly_charge -> amount_due -> audience``; each
audience filters ``users`` first so the charge is computed only for
candidates, and the tariff table joins as a small dimension.
"""

from __future__ import annotations

from datetime import datetime, time, timedelta
from zoneinfo import ZoneInfo

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from abonent.functions.text import has_text, is_off, numeric_prefix
from abonent.functions.timebands import (
    DEFAULT_ZONE,
    after_quiet_hours,
    date_text,
    local_date,
    local_datetime,
    local_ts,
    minus_months,
    instant,
    ts_lit,
    within,
)

# Suffixes of the seven ``ext_discount_*`` subscriber attributes.
DISCOUNT_FIELDS = ("extended", "global", "global_fixed", "packet", "packet_fixed", "subs", "device")

_ATTRIBUTES = [f"ext_discount_{k}" for k in DISCOUNT_FIELDS]

CHARGE_TYPE = "decimal(38,12)"
# Intermediate discount width: wide enough for every branch without losing digits,
# narrow enough that ``fee - discount`` stays exact.
_DISCOUNT_WORK = "decimal(35,12)"

def tariff_columns() -> list[Column]:
    """Tariff columns joined onto subscribers; the tariff IP price is renamed."""
    return [
        F.col("gid"), F.col("fixed"), F.col("fixed_cost"), F.col("fixed_cost2"), F.col("razresh_minus"),
        F.col("real_price").alias("tariff_ip_price"), F.col("do_credit_vremen"),
        F.col("do_credit_swing_date"),
    ]


def _pivot() -> list[Column]:
    """The greatest value of each discount attribute, under its short name."""
    return [
        F.max(F.when(F.col("key") == a, F.col("value"))).alias(k) for a, k in zip(_ATTRIBUTES, DISCOUNT_FIELDS, strict=True)
    ]


def discount_profile(fields: DataFrame) -> DataFrame:
    """One row per ``uid`` with the seven discount attributes as text columns.

    Keys match exactly; when a key repeats, the greatest non-NULL value in
    binary order wins. The key filter reaches the Parquet scan, and the pivot
    is one partially-aggregated ``groupBy``.
    """
    return fields.filter(F.col("key").isin(_ATTRIBUTES)).groupBy("uid").agg(*_pivot())


def _ip_fee(personal_ip_price: bool) -> Column:
    fee = F.when((F.col("real_ip") == 0) | (F.col("real_ipfree") == 1), F.lit(0)).when(
        F.col("real_price") == 0, F.col("tariff_ip_price")
    )
    if personal_ip_price:
        fee = fee.otherwise(F.col("real_price"))
    return fee.cast("decimal(18,6)")


def _share(percentage: Column) -> Column:
    """A percentage in text as an exact fraction; times a fee it keeps all digits. NULL beyond ten billion percent."""
    return (numeric_prefix(percentage) * F.lit("0.01").cast("decimal(2,2)")).try_cast("decimal(18,10)")


def _discount() -> Column:
    base_all = F.col("fixed_cost") + F.col("ip_fee")
    none = F.lit(0).cast(_DISCOUNT_WORK)

    def of(base: Column, value: Column, fixed: Column) -> Column:
        """Nothing, a share of ``base`` or a fixed amount."""
        return F.when(is_off(value), none).when(is_off(fixed), (base * _share(value)).cast(_DISCOUNT_WORK)).otherwise(
            numeric_prefix(value).cast(_DISCOUNT_WORK)
        )

    return F.when(is_off(F.col("extended")), of(base_all, F.col("global"), F.col("global_fixed"))).otherwise(
        of(F.col("fixed_cost"), F.col("packet"), F.col("packet_fixed"))
    )


def rate(
    users: DataFrame, packets: DataFrame, profile: DataFrame, personal_ip_price: bool = False
) -> DataFrame:
    """``users`` with tariff columns, ``ip_fee``, ``discount`` and ``charge``.

    Tariff values are NULL for an unknown ``gid``. ``charge`` is not floored
    and is NULL when any term is.
    """
    tariffs = packets.select(*tariff_columns())
    rated = users.join(tariffs, "gid", "left").join(profile, "uid", "left")
    rated = rated.withColumn("ip_fee", _ip_fee(personal_ip_price))
    rated = rated.withColumn("discount", _discount())
    return rated.withColumn(
        "charge", (F.col("fixed_cost") + F.col("ip_fee") - F.col("discount")).cast(CHARGE_TYPE)
    )


def monthly_charge(
    users: DataFrame, packets: DataFrame, fields: DataFrame, personal_ip_price: bool = False
) -> DataFrame:
    """Next monthly charge of every subscriber (one row per ``users`` row)."""
    rated = rate(users, packets, discount_profile(fields), personal_ip_price)
    return rated.select(
        "uid", "gid", "fixed_cost", "ip_fee",
        F.col("discount").cast(CHARGE_TYPE).alias("discount"), "charge",
    )


def with_amount(rated: DataFrame) -> DataFrame:
    """Add ``funds`` and the shortfall ``amount`` (never negative, 0 for NULL)."""
    funds = (
        F.col("deposit")
        + F.when(F.col("credit_unlimited") == 1, F.col("credit")).otherwise(F.lit(0))
        + F.col("razresh_minus")
    )
    out = rated.withColumn("funds", funds.cast("decimal(38,6)"))
    short = F.col("funds").cast("decimal(20,6)") - F.col("charge").cast("decimal(36,12)")
    amount = F.when(short < 0, F.abs(F.round(short, 2))).otherwise(F.lit(0))
    return out.withColumn("amount", amount.cast("decimal(38,2)"))


def amount_due(
    users: DataFrame, packets: DataFrame, fields: DataFrame, personal_ip_price: bool = False
) -> DataFrame:
    """Each subscriber's shortfall of funds against the next monthly charge."""
    due = with_amount(rate(users, packets, discount_profile(fields), personal_ip_price))
    return due.select("uid", "user", "sms_tel", "funds", "charge", "amount")


# --- reminder audiences ----------------------------------------------------

AUDIENCE_COLUMNS = ("uid", "user", "sms_tel", "amount")
REMINDER_KINDS = ("payment", "block", "stop", "credit")
DEFAULT_DAYS = {"payment": 2, "block": 5, "stop": 1, "credit": 1}


def _candidates(users: DataFrame, packets: DataFrame) -> DataFrame:
    """Active subscribers with a phone on a tariff billed on their own day."""
    u = users.filter((F.col("state") == 1) & has_text("sms_tel"))
    return u.join(packets.select(*tariff_columns()).filter(F.col("fixed") == 11), "gid")


def _fee_not_below_threshold() -> Column:
    return F.col("fixed_cost") >= F.col("fixed_cost2")


def _entry_uids(entries: DataFrame, as_of, days: int) -> DataFrame:
    """Subscribers with a type-20 accounting entry in the look-back."""
    return entries.filter(
        (F.col("bughtypeid") == 20) & within("date", as_of, timedelta(days=days))
    ).select("uid")


def _credit_uids(services: DataFrame, as_of, days: int, zone: str) -> DataFrame:
    """Subscribers whose active credit service started on the given day of month."""
    day = local_date(as_of, zone, -days).day
    return services.filter(
        F.col("usluga").isin(1, 2)
        & (F.col("active") == 1)
        & (F.dayofmonth(local_ts("date_start", zone)) == day)
    ).select("uid")


def with_profile(cand: DataFrame, fields: DataFrame) -> DataFrame:
    """Candidates with their discount attributes.

    The attributes join the candidates before the pivot, so a narrow audience
    never aggregates every subscriber's attributes, and subscribers are read once.
    """
    attrs = fields.filter(F.col("key").isin(_ATTRIBUTES)).select("uid", "key", "value")
    return cand.join(attrs, "uid", "left").groupBy(*cand.columns).agg(*_pivot())


def _judged(cand: DataFrame, fields: DataFrame, personal_ip_price: bool = False) -> DataFrame:
    """Candidates (with their tariff) with the next charge and the amount due."""
    rated = with_profile(cand, fields).withColumn("ip_fee", _ip_fee(personal_ip_price))
    return with_amount(rated.withColumn("discount", _discount()).withColumn(
        "charge", (F.col("fixed_cost") + F.col("ip_fee") - F.col("discount")).cast(CHARGE_TYPE)
    ))


def _due_for(cand: DataFrame, fields: DataFrame) -> DataFrame:
    return _judged(cand, fields).filter(F.col("amount") != 0)


def payment_reminder_audience(
    users: DataFrame, packets: DataFrame, fields: DataFrame, as_of,
    days: int = 2, zone: str = DEFAULT_ZONE,
) -> DataFrame:
    """Who must top up before their billing day ``days`` ahead, by how much."""
    target = local_date(as_of, zone, days)
    cand = _candidates(users, packets).filter(
        (F.col("blocked") == 0) & (F.col("date_abonka") == target.day)
    )
    return _due_for(cand, fields).select(
        *AUDIENCE_COLUMNS, F.lit(date_text(target)).alias("date")
    )


def block_warning_audience(
    users: DataFrame, packets: DataFrame, fields: DataFrame, as_of,
    days: int = 5, zone: str = DEFAULT_ZONE,
) -> DataFrame:
    """Blocked subscribers whose billing day is ``days`` ahead."""
    target = local_date(as_of, zone, days)
    cand = _candidates(users, packets).filter(
        (F.col("blocked") == 1) & _fee_not_below_threshold() & (F.col("date_abonka") == target.day)
    )
    return _due_for(cand, fields).select(*AUDIENCE_COLUMNS)


def suspension_audience(
    users: DataFrame, packets: DataFrame, fields: DataFrame, entries: DataFrame, as_of,
    days: int = 1, zone: str = DEFAULT_ZONE,
) -> DataFrame:
    """Blocked subscribers ``days`` past their billing day with a fresh type-20 entry."""
    target = local_date(as_of, zone, -days)
    cand = _candidates(users, packets).filter(
        (F.col("blocked") == 1) & _fee_not_below_threshold() & (F.col("date_abonka") == target.day)
    ).join(_entry_uids(entries, as_of, days), "uid", "left_semi")
    return _due_for(cand, fields).select(*AUDIENCE_COLUMNS)


def credit_reminder_audience(
    users: DataFrame, packets: DataFrame, fields: DataFrame, services: DataFrame, as_of,
    days: int = 1, zone: str = DEFAULT_ZONE,
) -> DataFrame:
    """Subscribers whose promised-payment credit started on this day of month."""
    cand = _candidates(users, packets).filter(
        (F.col("credit") != 0)
        & (F.col("do_credit_vremen") == 1)
        & (F.col("do_credit_swing_date") == 1)
    ).join(_credit_uids(services, as_of, days, zone), "uid", "left_semi")
    return _due_for(cand, fields).select(*AUDIENCE_COLUMNS)


def reminder_audience(
    kind: str, users: DataFrame, packets: DataFrame, fields: DataFrame,
    entries: DataFrame, services: DataFrame, as_of, zone: str = DEFAULT_ZONE,
    days: int | None = None,
) -> DataFrame:
    """The audience of one reminder kind at its default look-ahead."""
    d = DEFAULT_DAYS[kind] if days is None else days
    if kind == "payment":
        return payment_reminder_audience(users, packets, fields, as_of, d, zone)
    if kind == "block":
        return block_warning_audience(users, packets, fields, as_of, d, zone)
    if kind == "stop":
        return suspension_audience(users, packets, fields, entries, as_of, d, zone)
    if kind == "credit":
        return credit_reminder_audience(users, packets, fields, services, as_of, d, zone)
    raise ValueError(f"unknown reminder kind {kind!r}")


def daily_reminder_run(
    users: DataFrame, packets: DataFrame, fields: DataFrame, entries: DataFrame,
    services: DataFrame, as_of, zone: str = DEFAULT_ZONE,
) -> DataFrame:
    """All four reminder audiences in one pass over the subscriber base.

    Candidates are rated once; each kind is a flag on the rated row, and the
    entry and credit tests join as distinct-uid sets. The flags are exploded
    into one row per (kind, uid).
    """
    pay_day = local_date(as_of, zone, DEFAULT_DAYS["payment"])
    block_day = local_date(as_of, zone, DEFAULT_DAYS["block"]).day
    stop_day = local_date(as_of, zone, -DEFAULT_DAYS["stop"]).day
    entry_uids = _entry_uids(entries, as_of, DEFAULT_DAYS["stop"]).distinct() \
        .withColumn("_entry", F.lit(True))
    credit_uids = _credit_uids(services, as_of, DEFAULT_DAYS["credit"], zone).distinct() \
        .withColumn("_credit", F.lit(True))

    blocked, day = F.col("blocked"), F.col("date_abonka")
    pay = (blocked == 0) & (day == pay_day.day)
    block = (blocked == 1) & _fee_not_below_threshold() & (day == block_day)
    stop = (blocked == 1) & _fee_not_below_threshold() & (day == stop_day)
    credit = (
        (F.col("credit") != 0) & (F.col("do_credit_vremen") == 1) & (F.col("do_credit_swing_date") == 1)
    )
    cand = _candidates(users, packets).filter(pay | block | stop | credit)
    cand = cand.join(entry_uids, "uid", "left").join(credit_uids, "uid", "left")
    kinds = F.array(
        F.when(pay, F.lit("payment")),
        F.when(block, F.lit("block")),
        F.when(stop & F.coalesce(F.col("_entry"), F.lit(False)), F.lit("stop")),
        F.when(credit & F.coalesce(F.col("_credit"), F.lit(False)), F.lit("credit")),
    )
    flagged = cand.withColumn("_kinds", F.array_compact(kinds)).filter(F.size("_kinds") > 0)
    due = _due_for(flagged, fields)
    return due.select(
        F.explode("_kinds").alias("kind"), *AUDIENCE_COLUMNS
    ).withColumn(
        "date", F.when(F.col("kind") == "payment", F.lit(date_text(pay_day)))
    ).select("kind", "uid", "user", "sms_tel", "amount", "date")


def income_forecast(
    users: DataFrame, packets: DataFrame, fields: DataFrame, as_of, days: int = 30, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """What each of the coming dates brings in, and what the subscribers' funds don't cover.

    Subscribers are summed by billing day first, so each is rated once however
    many dates fall on that day. All dates are judged by the present balances.
    """
    charged = users.filter((F.col("state") == 1) & (F.col("blocked") == 0)).join(
        packets.select(*tariff_columns()).filter(F.col("fixed") == 11), "gid"
    )
    by_day = _judged(charged, fields).groupBy("date_abonka").agg(
        F.count(F.lit(1)).alias("subscribers"), F.count_if(F.col("charge").isNull()).alias("unrated"),
        F.sum("charge").alias("charge"), F.count_if(F.col("amount") > 0).alias("uncovered"), F.sum("amount").alias("shortfall"),
    )
    first, last = (F.lit(local_date(as_of, zone).isoformat()).cast("date") + n for n in (1, days))
    dates = users.sparkSession.range(1).select(F.explode(F.sequence(first, last)).alias("day"))
    filled = lambda name, kind: F.coalesce(F.col(name), F.lit(0)).cast(kind).alias(name)
    return dates.join(by_day, F.dayofmonth("day") == F.col("date_abonka"), "left").select(
        "day", filled("subscribers", "long"), filled("unrated", "long"), filled("charge", CHARGE_TYPE),
        filled("uncovered", "long"), filled("shortfall", "decimal(38,2)"),
    )


# --- billing-day shift, bonus, discount removals --------------------------

def billing_day_shift(
    users: DataFrame, packets: DataFrame, logs: DataFrame, as_of,
    zone: str = DEFAULT_ZONE, days: int = 1, back: int = 2,
) -> DataFrame:
    """Subscribers unblocked after a block in the last calendar month get a new billing day.

    Returns the change set ``(uid, gid, old_day, new_day)``; the users
    snapshot and the audit rows are both derived from it.
    """
    old_day = local_date(as_of, zone, -days).day
    new_day = local_date(as_of, zone, -back).day
    now = instant(as_of)
    blocks = logs.filter(
        (F.col("valuename") == "blocked")
        & (numeric_prefix("oldvalue") == 0)
        & (numeric_prefix("newvalue") == 1)
        & (F.col("date") > ts_lit(minus_months(now, 1)))
        & (F.col("date") <= ts_lit(now))
    ).select("uid")
    selected = users.filter(
        (F.col("state") == 1) & (F.col("blocked") == 0) & (F.col("date_abonka") == old_day)
    ).join(packets.filter(F.col("fixed") == 11).select("gid"), "gid").join(blocks, "uid", "left_semi")
    return selected.select(
        "uid", "gid", F.col("date_abonka").alias("old_day"), F.lit(new_day).alias("new_day")
    )


def no_discount() -> Column:
    """No discount: global and extended off, or extended exactly '1' with packet, subs, device off."""
    return (is_off("global") & is_off("extended")) | (
        (F.col("extended") == "1") & is_off("packet") & is_off("subs") & is_off("device")
    )


def birthday_bonus(
    users: DataFrame, fields: DataFrame, ledger: DataFrame, as_of,
    zone: str = DEFAULT_ZONE, amount: str = "90.00",
) -> DataFrame:
    """Bonus ledger rows for active subscribers without discounts on their birthday.

    A subscriber who already has a bonus row created on the same local date
    gets none, so a re-run posts nothing twice.
    """
    today = local_date(as_of, zone)
    born = users.filter(
        (F.col("state") == 1)
        & has_text("sms_tel")
        & (F.month("date_birth") == today.month)
        & (F.dayofmonth("date_birth") == today.day)
    ).select("uid")
    eligible = with_profile(born, fields).filter(no_discount())
    day_start = datetime.combine(today, time.min, ZoneInfo(zone))
    posted = ledger.filter(
        (F.col("category") == -1)
        & (F.col("creation_time") >= ts_lit(day_start))
        & (F.col("creation_time") < ts_lit(day_start + timedelta(days=1)))
    ).select(F.col("user_ref").alias("uid"))
    fresh = eligible.join(posted, "uid", "left_anti")
    now = ts_lit(as_of)
    return fresh.select(
        F.lit("").alias("misc_id"),
        F.lit(-1).alias("category"),
        F.col("uid").alias("user_ref"),
        F.lit(amount).cast("decimal(10,2)").alias("amount"),
        now.alias("creation_time"),
        now.alias("update_time"),
    )


DISCOUNT_VALUE_FIELDS = (
    "ext_discount_global", "ext_discount_packet", "ext_discount_subs", "ext_discount_device",
)


def discount_removal_changes(logs: DataFrame) -> DataFrame:
    """System changes that removed a discount: old value set, new value NULL."""
    return logs.filter(
        (F.col("stuffid") == 0)
        & (F.col("logtypeid") == 1)
        & F.col("valuename").isin(*DISCOUNT_VALUE_FIELDS)
        & has_text("oldvalue")
        & (F.col("oldvalue") != "0")
        & F.col("newvalue").isNull()
    )


def discount_removals(
    users: DataFrame, logs: DataFrame, as_of,
    window: timedelta = timedelta(minutes=1), zone: str = DEFAULT_ZONE,
) -> DataFrame:
    """Subscribers whose discount the system just removed, with the send time."""
    changed = discount_removal_changes(logs.filter(within("date", as_of, window))).select("uid")
    return users.filter(has_text("sms_tel")).join(changed, "uid", "left_semi").select(
        "uid", "user", "sms_tel", after_quiet_hours(ts_lit(as_of), zone).alias("send_at")
    )
