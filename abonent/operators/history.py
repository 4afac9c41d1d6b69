"""The subscriber table as it stood at a past moment."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from abonent.functions.timebands import ts_lit

# Fields rebuilt from the change log, and how their text values are read.
FIELDS = {
    "state": "int", "blocked": "int", "gid": "int", "date_abonka": "int",
    "deposit": "decimal(18,6)", "credit": "decimal(18,6)", "fio": "string", "sms_tel": "string",
}


def logged_value(text: Column, kind: str) -> Column:
    """A logged text under its field's type: the leading number, 0 without one, NULL when too large."""
    if kind == "string":
        return text
    pattern = r"^ *([+-]?[0-9]+)" if kind == "int" else r"^ *([+-]?[0-9]+(?:\.[0-9]+)?)"
    digits = F.regexp_extract(text, pattern, 1)
    return F.when(digits == "", F.lit(0).cast(kind)).otherwise(digits.try_cast(kind))


def subscribers_as_of(users: DataFrame, logs: DataFrame, as_of) -> DataFrame:
    """Undo every field change after ``as_of``: the old value of the earliest later change holds.

    Changes at the same instant go to the greatest old value, NULL lowest.
    """
    later = logs.filter(
        (F.col("logtypeid") == 1) & F.col("valuename").isin(*FIELDS) & (F.col("date") > ts_lit(as_of))
    )
    change = F.struct((-F.unix_micros("date")).alias("_back"), "oldvalue")
    firsts = later.groupBy("uid").agg(
        *[F.max(F.when(F.col("valuename") == name, change)).alias(f"_{name}") for name in FIELDS]
    )
    values = [
        F.when(F.col(f"_{name}").isNull(), F.col(name)).otherwise(logged_value(F.col(f"_{name}.oldvalue"), kind)).alias(name)
        for name, kind in FIELDS.items()
    ]
    return users.select("uid", *FIELDS).join(firsts, "uid", "left").select("uid", *values)
