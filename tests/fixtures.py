"""Small hand-built billing tables for the rule tests, with odd rows on purpose."""

from __future__ import annotations

from datetime import date, datetime, timezone
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from abonent.sources.schemas import SCHEMAS

UTC = timezone.utc


def ts(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def frame(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """A table with its declared schema; missing columns are NULL."""
    schema = SCHEMAS[name]
    data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(data, schema)


def user(uid: int, **kw) -> dict:
    """A subscriber with the defaults of the money cases: fee 500, tariff IP 150, deposit 100."""
    row = dict(
        uid=uid, user=f"u{uid}", gid=1, state=1, blocked=0, deposit=Decimal("100"), credit=Decimal("0"),
        credit_unlimited=0, real_ip=0, real_ipfree=0, real_price=Decimal("0"), date_abonka=3,
        date_birth=date(1980, 3, 1), fio="Иванова Анна Петровна", sms_tel=f"7000{uid}",
    )
    row.update(kw)
    return row


def packet(gid: int = 1, **kw) -> dict:
    row = dict(
        gid=gid, packet="Base", fixed=11, fixed_cost=Decimal("500"), fixed_cost2=Decimal("300"),
        razresh_minus=Decimal("0"), real_price=Decimal("150"), do_credit_vremen=1, do_credit_swing_date=1,
    )
    row.update(kw)
    return row


def fields(uid: int, **attrs) -> list[dict]:
    return [dict(uid=uid, key=f"ext_discount_{k}", value=v) for k, v in attrs.items()]
