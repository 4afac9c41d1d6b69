"""Evaluation time, look-back bands and local calendars.

Every time-dependent job takes an explicit ``as_of`` instant instead of
reading the clock, so a past run can be replayed exactly. Band bounds are
computed once on the driver and enter the plan as literals, which lets
Spark push them into the Parquet scan.
"""

from __future__ import annotations

import calendar
from datetime import date, datetime, timedelta, timezone
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_ZONE = "Asia/Yekaterinburg"

# Russian month names in the genitive case, January to December, as used in
# "3 марта" ("the 3rd of March") in reminder texts.
GENITIVE_MONTHS = (
    "января", "февраля", "марта", "апреля", "мая", "июня",
    "июля", "августа", "сентября", "октября", "ноября", "декабря",
)


def instant(value: datetime | str) -> datetime:
    """Normalise an ``as_of`` value to an aware UTC datetime.

    Strings and naive datetimes are read as UTC.
    """
    if isinstance(value, str):
        value = datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    return value.astimezone(timezone.utc)


def ts_lit(value: datetime | str) -> Column:
    """A timestamp literal for an instant, independent of the session zone."""
    moment = instant(value)
    return F.lit(moment.strftime("%Y-%m-%dT%H:%M:%S.%f") + "+00:00").cast("timestamp")


def within(col: Column | str, as_of, window: timedelta) -> Column:
    """``as_of - window < col <= as_of``: a look-back that ignores future rows."""
    c = F.col(col) if isinstance(col, str) else col
    now = instant(as_of)
    return (c > ts_lit(now - window)) & (c <= ts_lit(now))


def within_inclusive(col: Column | str, as_of, window: timedelta) -> Column:
    """``as_of - window <= col <= as_of``: the start bound is included."""
    c = F.col(col) if isinstance(col, str) else col
    now = instant(as_of)
    return (c >= ts_lit(now - window)) & (c <= ts_lit(now))


def between(col: Column | str, as_of, far: timedelta, near: timedelta) -> Column:
    """``as_of - far < col < as_of - near``, both bounds strict."""
    c = F.col(col) if isinstance(col, str) else col
    now = instant(as_of)
    return (c > ts_lit(now - far)) & (c < ts_lit(now - near))


def local_datetime(as_of, zone: str) -> datetime:
    """The wall-clock time of ``as_of`` in ``zone``."""
    return instant(as_of).astimezone(ZoneInfo(zone))


def local_date(as_of, zone: str, days: int = 0) -> date:
    """The local calendar date of ``as_of + days`` in ``zone``."""
    return (instant(as_of) + timedelta(days=days)).astimezone(ZoneInfo(zone)).date()


def minus_months(moment: datetime, months: int) -> datetime:
    """Calendar subtraction that clamps to the month's last day (31 Mar - 1 = 28/29 Feb)."""
    month0 = moment.month - 1 - months
    year = moment.year + month0 // 12
    month = month0 % 12 + 1
    day = min(moment.day, calendar.monthrange(year, month)[1])
    return moment.replace(year=year, month=month, day=day)


def yymm(as_of, zone: str) -> str:
    """Two-digit year and month of ``as_of`` in ``zone``, e.g. ``2503``."""
    return local_datetime(as_of, zone).strftime("%y%m")


def date_text(day: date) -> str:
    """Unpadded day, a space and the genitive month name: ``3 марта``."""
    return f"{day.day} {GENITIVE_MONTHS[day.month - 1]}"


def local_ts(col: Column | str, zone: str) -> Column:
    """Wall-clock timestamp of an instant column in ``zone`` (UTC session)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.from_utc_timestamp(c, zone)


def same_month_day(col: Column | str, day: date) -> Column:
    """The date column falls on ``day``'s month and day; 29 Feb only in leap years."""
    c = F.col(col) if isinstance(col, str) else col
    return (F.month(c) == day.month) & (F.dayofmonth(c) == day.day)


def after_quiet_hours(at: Column, zone: str) -> Column:
    """When a message may go out: at 10:00 local time if ``at`` is earlier, at 10:00 the next day in hour 23, else at once."""
    local = F.from_utc_timestamp(at, zone)
    ten = lambda days: F.to_utc_timestamp(F.date_trunc("day", local) + F.expr(f"INTERVAL '{days} 10' DAY TO HOUR"), zone)
    return F.when(F.hour(local) < 10, ten(0)).when(F.hour(local) == 23, ten(1)).otherwise(at)
