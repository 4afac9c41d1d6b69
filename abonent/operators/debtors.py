"""Subscribers connected to a debtor through the phones they use or used."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from abonent.operators.components import connected_components


def phone_number(text: Column | str) -> Column:
    """The last ten digits of a phone in any format; NULL with fewer."""
    digits = F.regexp_replace(text, "[^0-9]", "")
    return F.when(F.length(digits) >= 10, F.right(digits, F.lit(10)))


def linked_debtors(users: DataFrame, sms_logs: DataFrame) -> DataFrame:
    """Active subscribers whose group, linked by shared phones over any distance, holds a blocked account in debt."""
    used = users.select("uid", phone_number("sms_tel").alias("_phone")).unionByName(
        sms_logs.join(users.select("uid"), "uid", "left_semi").select("uid", phone_number("sms_phone").alias("_phone"))
    ).filter(F.col("_phone").isNotNull()).distinct()
    # Everybody on a phone is linked to its lowest uid, so a shared phone gives one link per subscriber.
    lowest = used.groupBy("_phone").agg(F.min("uid").alias("b"))
    links = used.join(lowest, "_phone").select(F.col("uid").alias("a"), "b")
    groups = connected_components(links).select(F.col("node").alias("uid"), F.col("component").alias("group_id"))
    members = users.select("uid", "state", "blocked", "deposit").join(groups, "uid")
    debts = members.filter((F.col("blocked") == 1) & (F.col("deposit") < 0)).groupBy("group_id").agg(
        F.count(F.lit(1)).alias("debtors"), (-F.sum("deposit")).cast("decimal(38,6)").alias("debt")
    )
    return members.filter((F.col("state") == 1) & (F.col("blocked") == 0)).join(debts, "group_id").select(
        "uid", "group_id", "debtors", "debt"
    )
