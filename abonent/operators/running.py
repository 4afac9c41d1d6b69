"""Running maxima over ordered rows, computed in slots so that no key needs a task of its own."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def earlier_max(
    df: DataFrame, keys: list[str], order: list[str], value: Column, slot: Column | None, name: str
) -> DataFrame:
    """Add ``name``: the greatest ``value`` among the rows before each row of its key, NULL before the first.

    ``slot`` must not fall as ``order`` rises (an hour or day of the ordering
    time). Rows are compared within a slot; one row per slot carries the
    maximum of the slots before it. Rows with a NULL key or slot are dropped.

    Keys that hold a slot already, such as a subscriber and a day, need none (None):
    nothing is carried then, and the rows stay dealt out by their keys for a later grouping.
    """
    if slot is None:
        group = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
        return df.dropna(subset=keys).withColumn(name, F.max(value).over(group))
    rows = df.withColumn("_slot", slot).withColumn("_value", value)
    before = Window.partitionBy(*keys).orderBy("_slot").rowsBetween(Window.unboundedPreceding, -1)
    carried = rows.groupBy(*keys, "_slot").agg(F.max("_value").alias("_top")).select(
        *keys, "_slot", F.max("_top").over(before).alias("_carried")
    )
    inside = Window.partitionBy(*keys, "_slot").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return rows.join(carried, [*keys, "_slot"]).withColumn(
        name, F.greatest(F.max("_value").over(inside), F.col("_carried"))
    ).drop("_slot", "_value", "_carried")


def day_slot(ts: Column | str) -> Column:
    """The UTC day of an instant as a slot."""
    return F.to_date(ts)
