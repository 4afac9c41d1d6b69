"""Money rules of the monthly charge and the amount due, and the reminder audiences."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from abonent.functions.timebands import after_quiet_hours, ts_lit
from abonent.operators import billing
from tests.fixtures import fields, frame, packet, ts, user

AS_OF = ts("2025-03-01 00:00:00")  # 05:00 on 1 March in the default zone

# (change to the defaults, attributes, expected amount)
MONEY_CASES = [
    ({}, {}, "400.00"),
    ({"real_ip": 1}, {}, "550.00"),
    ({"real_ip": 1, "real_ipfree": 1}, {}, "400.00"),
    ({"real_ip": 1, "real_price": Decimal("99")}, {}, "0.00"),
    ({"credit": Decimal("200")}, {}, "400.00"),
    ({"credit": Decimal("200"), "credit_unlimited": 1}, {}, "200.00"),
    ({"real_ip": 1}, {"global": "10"}, "485.00"),
    ({"real_ip": 1}, {"global": "10", "global_fixed": "1"}, "540.00"),
    ({"real_ip": 1}, {"extended": "1", "packet": "10", "global": "50"}, "500.00"),
    ({}, {"extended": "1", "packet": "30", "packet_fixed": "1"}, "370.00"),
    ({}, {"extended": "", "global": "10"}, "400.00"),
    ({}, {"global": "10%"}, "350.00"),
    ({}, {"global": " 7"}, "365.00"),
    ({}, {"global": "abc"}, "400.00"),
    ({}, {"global": "0.00", "global_fixed": "1"}, "400.00"),
    ({"deposit": Decimal("-150")}, {"global": "600", "global_fixed": "1"}, "50.00"),
    ({"deposit": Decimal("499.995")}, {}, "0.01"),
    ({"deposit": Decimal("499.996")}, {}, "0.00"),
    ({"deposit": None}, {}, "0.00"),
]


@pytest.mark.parametrize("change,attrs,expected", MONEY_CASES)
def test_amount_due_cases(spark, change, attrs, expected):
    users = frame(spark, "users", [user(1, **change)])
    packets = frame(spark, "packets", [packet()])
    attrs_rows = frame(spark, "users_custom_fields", fields(1, **attrs))
    row = billing.amount_due(users, packets, attrs_rows).collect()[0]
    assert row["amount"] == Decimal(expected)


def test_razresh_minus_lowers_amount(spark):
    users = frame(spark, "users", [user(1)])
    packets = frame(spark, "packets", [packet(razresh_minus=Decimal("50"))])
    empty = frame(spark, "users_custom_fields", [])
    assert billing.amount_due(users, packets, empty).collect()[0]["amount"] == Decimal("350.00")


def test_personal_ip_price_option(spark):
    users = frame(spark, "users", [user(1, real_ip=1, real_price=Decimal("99"))])
    packets = frame(spark, "packets", [packet()])
    empty = frame(spark, "users_custom_fields", [])
    due = billing.amount_due(users, packets, empty, personal_ip_price=True).collect()[0]
    assert due["amount"] == Decimal("499.00")


def test_unknown_tariff_gives_null_charge_and_zero_amount(spark):
    users = frame(spark, "users", [user(1, gid=999)])
    packets = frame(spark, "packets", [packet()])
    empty = frame(spark, "users_custom_fields", [])
    charge = billing.monthly_charge(users, packets, empty).collect()[0]
    assert charge["charge"] is None and charge["fixed_cost"] is None
    assert billing.amount_due(users, packets, empty).collect()[0]["amount"] == Decimal("0.00")


def test_discount_profile_keys_and_repeats(spark):
    rows = [
        dict(uid=1, key="ext_discount_global", value="10"),
        dict(uid=1, key="ext_discount_global", value="5"),
        dict(uid=1, key="ext_discount_global", value=None),
        dict(uid=1, key="EXT_DISCOUNT_PACKET", value="50"),
        dict(uid=1, key="comment", value="x" * 2000),
        dict(uid=2, key="ext_discount_extended", value=" 1"),
        dict(uid=2, key="ext_discount_extended", value=" 1"),
        dict(uid=3, key="comment", value="only other keys"),
    ]
    prof = {r["uid"]: r for r in billing.discount_profile(frame(spark, "users_custom_fields", rows)).collect()}
    assert set(prof) == {1, 2}
    assert prof[1]["global"] == "5"  # binary order: "5" > "10"
    assert prof[1]["packet"] is None
    assert prof[2]["extended"] == " 1"


def test_discount_profile_hot_subscriber_matches_brute_force(spark):
    import random

    rng = random.Random(7)
    keys = [f"ext_discount_{k}" for k in billing.DISCOUNT_FIELDS] + ["comment", "Ext_Discount_Global"]
    values = [None, "", "0", "5", "10", "10%", " 7", "abc", "99"]
    # uid 1 holds a third of all rows, with many repeated keys; the rest are spread thin.
    rows = [
        dict(uid=1 if i % 3 == 0 else rng.randint(2, 60), key=rng.choice(keys), value=rng.choice(values))
        for i in range(3000)
    ]
    expected: dict[int, dict] = {}
    for r in rows:
        if r["key"] not in keys[: len(billing.DISCOUNT_FIELDS)]:
            continue
        prof = expected.setdefault(r["uid"], {k: None for k in billing.DISCOUNT_FIELDS})
        name = r["key"].removeprefix("ext_discount_")
        if r["value"] is not None and (prof[name] is None or r["value"].encode() > prof[name].encode()):
            prof[name] = r["value"]
    df = frame(spark, "users_custom_fields", rows).repartition(6)
    got = {r["uid"]: {k: r[k] for k in billing.DISCOUNT_FIELDS} for r in billing.discount_profile(df).collect()}
    assert got == expected


def test_larger_deposit_never_raises_amount(spark):
    deposits = [Decimal(x) for x in ("-500", "-1", "0", "99.995", "250", "499.99", "1000")]
    users = frame(spark, "users", [user(i, deposit=d) for i, d in enumerate(deposits)])
    packets = frame(spark, "packets", [packet()])
    empty = frame(spark, "users_custom_fields", [])
    amounts = {r["uid"]: r["amount"] for r in billing.amount_due(users, packets, empty).collect()}
    ordered = [amounts[i] for i in range(len(deposits))]
    assert all(a >= b for a, b in zip(ordered, ordered[1:]))
    assert all(a >= 0 for a in ordered)


def test_payment_reminder_day_and_date_text(spark):
    users = frame(spark, "users", [
        user(1, date_abonka=3), user(2, date_abonka=2), user(3, date_abonka=3, sms_tel=""),
        user(4, date_abonka=3, blocked=1), user(5, date_abonka=3, state=2),
        user(6, date_abonka=3, deposit=Decimal("1000")),
    ])
    packets = frame(spark, "packets", [packet()])
    empty = frame(spark, "users_custom_fields", [])
    out = billing.payment_reminder_audience(users, packets, empty, AS_OF).collect()
    assert [(r["uid"], r["date"]) for r in out] == [(1, "3 марта")]


def test_billing_day_31_never_matches_short_month(spark):
    users = frame(spark, "users", [user(1, date_abonka=31)])
    packets = frame(spark, "packets", [packet()])
    empty = frame(spark, "users_custom_fields", [])
    for day in ("2024-04-28 00:00:00", "2024-04-29 00:00:00"):
        assert billing.payment_reminder_audience(users, packets, empty, ts(day), zone="UTC").count() == 0


def test_suspension_needs_fresh_type_20_entry(spark):
    users = frame(spark, "users", [user(1, blocked=1, date_abonka=28), user(2, blocked=1, date_abonka=28)])
    packets = frame(spark, "packets", [packet()])
    empty = frame(spark, "users_custom_fields", [])
    entries = frame(spark, "bugh_plategi_stat", [
        dict(uid=1, bughtypeid=20, date=ts("2025-02-28 20:00:00")),
        dict(uid=1, bughtypeid=20, date=ts("2025-02-28 20:00:00")),
        dict(uid=2, bughtypeid=20, date=ts("2025-02-27 23:00:00")),
    ])
    out = billing.suspension_audience(users, packets, empty, entries, AS_OF).collect()
    assert [r["uid"] for r in out] == [1]


def test_credit_reminder_any_month(spark):
    users = frame(spark, "users", [user(1, credit=Decimal("100"), date_abonka=9, blocked=1)])
    packets = frame(spark, "packets", [packet()])
    empty = frame(spark, "users_custom_fields", [])
    services = frame(spark, "bugh_uslugi_stat", [
        dict(uid=1, usluga=1, active=1, date_start=ts("2023-11-30 10:00:00")),
        dict(uid=1, usluga=2, active=1, date_start=ts("2023-12-30 10:00:00")),
    ])
    out = billing.credit_reminder_audience(users, packets, empty, services, ts("2024-01-31 00:00:00"), zone="UTC")
    assert [r["uid"] for r in out.collect()] == [1]


def test_daily_run_matches_single_audiences(spark, data_dir):
    from abonent.plans import billing_jobs

    sf = f"{data_dir}/sf0.01"
    run = billing_jobs.daily_reminder_run(spark, sf)
    got = {(r["kind"], r["uid"], r["amount"]) for r in run.collect()}
    want = set()
    for kind in billing.REMINDER_KINDS:
        for r in billing_jobs.reminder_audience(spark, sf, kind).collect():
            want.add((kind, r["uid"], r["amount"]))
    assert got == want and got


def test_billing_day_shift_example(spark):
    users = frame(spark, "users", [user(1, date_abonka=1), user(2, date_abonka=1)])
    packets = frame(spark, "packets", [packet()])
    logs = frame(spark, "logs", [
        dict(uid=1, stuffid=0, logtypeid=1, date=ts("2024-02-24 10:00:00"), valuename="blocked",
             oldvalue="", newvalue="1"),
        dict(uid=2, stuffid=0, logtypeid=1, date=ts("2024-02-24 10:00:00"), valuename="blocked",
             oldvalue=None, newvalue="1"),
    ])
    out = billing.billing_day_shift(users, packets, logs, ts("2024-03-02 00:00:00"), zone="UTC").collect()
    assert [(r["uid"], r["old_day"], r["new_day"]) for r in out] == [(1, 1, 29)]


def test_birthday_bonus_discount_rules(spark):
    born = date(1990, 3, 1)
    users = frame(spark, "users", [user(i, date_birth=born) for i in (1, 2, 3, 4)])
    attrs = frame(spark, "users_custom_fields",
                  fields(2, extended="1", **{"global": "10"}) + fields(3, extended="2") + fields(4, **{"global": "5"}))
    ledger = frame(spark, "addons_pay_api", [])
    out = billing.birthday_bonus(users, attrs, ledger, AS_OF).collect()
    assert sorted(r["user_ref"] for r in out) == [1, 2]
    assert all(r["amount"] == Decimal("90.00") and r["category"] == -1 for r in out)


@pytest.mark.parametrize("percentage, fee, discount", [
    ("3.333", "333.33", "11.109888900000"), ("0.00000001", "1", "0.000000000100"), ("  7%", "100", "7.000000000000"),
    ("\t7", "100", "0.000000000000"), ("33333333333333", "1", None),
])
def test_discount_shares_are_exact(spark, percentage, fee, discount):
    """Only spaces may stand before a number; a share beyond ten billion percent can't be rated."""
    users = frame(spark, "users", [user(1)])
    got = billing.monthly_charge(
        users, frame(spark, "packets", [packet(fixed_cost=Decimal(fee))]),
        frame(spark, "users_custom_fields", fields(1, **{"global": percentage})),
    ).first()
    assert got["discount"] == (discount and Decimal(discount))


def test_birthday_bonus_rerun_posts_nothing(spark):
    users = frame(spark, "users", [user(1, date_birth=date(1990, 3, 1))])
    empty = frame(spark, "users_custom_fields", [])
    ledger = frame(spark, "addons_pay_api", [
        dict(record_id=7, misc_id="", category=-1, user_ref=1, amount=Decimal("90.00"),
             creation_time=ts("2025-02-28 20:00:00")),
    ])
    assert billing.birthday_bonus(users, empty, ledger, AS_OF).count() == 0


def test_discount_removal_rules_and_quiet_hours(spark):
    users = frame(spark, "users", [user(1), user(2), user(3), user(4, sms_tel=None)])
    at = ts("2025-03-01 04:59:30")
    logs = frame(spark, "logs", [
        dict(uid=1, stuffid=0, logtypeid=1, date=at, valuename="ext_discount_global", oldvalue="10", newvalue=None),
        dict(uid=2, stuffid=0, logtypeid=1, date=at, valuename="ext_discount_global", oldvalue="10", newvalue="0"),
        dict(uid=3, stuffid=0, logtypeid=1, date=at, valuename="ext_discount_global", oldvalue="0", newvalue=None),
        dict(uid=4, stuffid=0, logtypeid=1, date=at, valuename="ext_discount_global", oldvalue="10", newvalue=None),
    ])
    out = billing.discount_removals(users, logs, ts("2025-03-01 05:00:00")).collect()
    assert [r["uid"] for r in out] == [1]
    # 10:00 local (UTC+5) is 05:00 UTC: sent at once.
    assert out[0]["send_at"].replace(tzinfo=None) == ts("2025-03-01 05:00:00").replace(tzinfo=None)


@pytest.mark.parametrize("local,expected", [
    ("09:59", "2025-03-01 10:00"), ("10:00", "2025-03-01 10:00"),
    ("22:59", "2025-03-01 22:59"), ("23:00", "2025-03-02 10:00"),
])
def test_quiet_hours(spark, local, expected):
    as_of = ts(f"2025-03-01 {local}:00")
    got = spark.range(1).select(after_quiet_hours(ts_lit(as_of), "UTC").alias("t")).collect()[0]["t"]
    assert got.strftime("%Y-%m-%d %H:%M") == expected


def test_load_subscribers_quarantine(spark, scratch):
    from abonent.plans.billing_jobs import run_load_subscribers
    from abonent.sources.tables import MissingColumnError, load_subscribers

    cols = ["uid", "user", "gid", "state", "blocked", "deposit", "credit", "credit_unlimited", "real_ip",
            "real_ipfree", "real_price", "date_abonka", "date_birth", "fio", "sms_tel", "extra"]
    # A landed text copy, made up for the test: a bad number, a bad date, a repeated and a missing id.
    rows = [
        ("1", "u1 ", "3", "1", "0", "10.5", "0", "0", "0", "0", "0", "5", "1980-01-02", " Fio ", "", "x"),
        ("2", "u2", "3", "1", "0", "ten", "0", "0", "0", "0", "0", "5", "1980-13-45", "F", "7", "x"),
        ("3", "u3", "3", "1", "0", "1", "0", "0", "0", "0", "0", "5", None, "F", "7", "x"),
        ("3", "u3b", "3", "1", "0", "1", "0", "0", "0", "0", "0", "5", None, "F", "7", "x"),
        (None, "u4", "3", "1", "0", "1", "0", "0", "0", "0", "0", "5", None, "F", "7", "x"),
    ]
    source = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in cols))
    good, bad = load_subscribers(source)
    got = {r["uid"]: r for r in good.collect()}
    assert set(got) == {1, 2}
    assert got[1]["user"] == "u1 " and got[1]["fio"] == " Fio " and got[1]["sms_tel"] == ""
    assert got[2]["deposit"] is None and got[2]["date_birth"] is None
    reasons = sorted(((r["uid"] or 0), r["reason"]) for r in bad.collect())
    assert reasons == [(0, "uid is null"), (2, "bad value: deposit,date_birth"), (3, "uid repeated"),
                       (3, "uid repeated")]
    assert "extra" not in good.columns
    rows_path, bad_path = run_load_subscribers(spark, source, scratch)
    assert spark.read.parquet(rows_path).count() == 2 and spark.read.parquet(bad_path).count() == 4
    with pytest.raises(MissingColumnError):
        load_subscribers(source.drop("sms_tel"))
