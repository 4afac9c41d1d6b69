"""Declared schemas of the billing tables and of the tables that stand in for
outside services (bank, fiscal service, SMS gateway, routers).

The host billing product owns these tables and declares no DDL for most of
them; these types are the contract every job reads against.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 6)
PRICE = T.DecimalType(10, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


S, L, I, TS, D, B = (
    T.StringType(), T.LongType(), T.IntegerType(), T.TimestampType(), T.DateType(), T.BooleanType(),
)

SCHEMAS: dict[str, T.StructType] = {
    "users": _schema(
        ("uid", L), ("user", S), ("gid", I), ("state", I), ("blocked", I),
        ("deposit", MONEY), ("credit", MONEY), ("credit_unlimited", I), ("real_ip", I),
        ("real_ipfree", I), ("real_price", MONEY), ("date_abonka", I), ("date_birth", D),
        ("fio", S), ("sms_tel", S),
    ),
    "packets": _schema(
        ("gid", I), ("packet", S), ("fixed", I), ("fixed_cost", MONEY), ("fixed_cost2", MONEY),
        ("razresh_minus", MONEY), ("real_price", MONEY), ("do_credit_vremen", I),
        ("do_credit_swing_date", I),
    ),
    "users_custom_fields": _schema(("uid", L), ("key", S), ("value", S)),
    "bugh_uslugi_stat": _schema(
        ("uid", L), ("usluga", I), ("active", I), ("date_start", TS), ("date_stop", TS),
    ),
    "bugh_plategi_stat": _schema(
        ("uid", L), ("bughtypeid", I), ("date", TS), ("summa", MONEY), ("comment", S),
    ),
    "logs": _schema(
        ("uid", L), ("gid", I), ("stuffid", L), ("logtypeid", I), ("date", TS),
        ("valuename", S), ("oldvalue", S), ("newvalue", S),
    ),
    "payment_orders": _schema(
        ("id", L), ("provider", S), ("user_id", L), ("order_id", S), ("ext_id", S),
        ("order_time", TS), ("order_price", PRICE),
    ),
    "addons_pay_api": _schema(
        ("record_id", L), ("misc_id", S), ("category", I), ("user_ref", L), ("amount", PRICE),
        ("creation_time", TS), ("update_time", TS), ("comment", S),
    ),
    "addons_pay_api_category": _schema(("category", I), ("categoryname", S)),
    "service_replies": _schema(
        ("reply_id", L), ("service", S), ("kind", S), ("ref", S), ("body", S),
        ("transport_error", S), ("ts", TS),
    ),
    "tickets_tickets": _schema(
        ("ticketid", L), ("useruid", L), ("subject", S), ("statustypeid", I),
        ("show_ticket_to_user", I), ("creationdate", TS), ("inworkdate", TS),
        ("inwork_by_stuffid", L), ("performingdate", TS), ("closingdate", TS),
        ("closed_by_stuffid", L), ("performer_ids", T.ArrayType(L)),
    ),
    "tickets_performers": _schema(("ticketid", L)),
    "tickets_messages": _schema(
        ("messageid", L), ("ticketid", L), ("stuffid", L), ("useruid", L), ("date", TS),
    ),
    "tickets_logs": _schema(("ticketid", L), ("logdate", TS), ("record", S), ("stuffid", L)),
    "tickets_notes": _schema(("ticketid", L), ("stuffid", L), ("note", S)),
    "logs_auth_cabinet": _schema(("login", S), ("auth_type", S), ("auth_date", TS), ("ip", S)),
    "logs_auth_admin": _schema(("stuffid", L), ("auth_type", S), ("auth_date", TS)),
    "stuff_personal": _schema(("stuffid", L), ("aclid", I), ("phone_mob", S), ("date_birth", D)),
    "radacct": _schema(
        ("radacctid", L), ("acctuniqueid", S), ("uid", L), ("username", S), ("nasipaddress", S),
        ("acctstarttime", TS), ("acctstoptime", TS), ("acctterminatecause", S),
        ("acctinputoctets", L), ("acctoutputoctets", L),
    ),
    "radnas": _schema(("nasname", S), ("naslogin", S), ("nastype", S)),
    "radcheck": _schema(("username", S), ("attribute", S), ("op", S), ("value", S)),
    "nas": _schema(("nasname", S), ("secret", S)),
    "receipts": _schema(
        ("user_id", L), ("int_id", S), ("ext_id", S), ("contact", S), ("state", S),
        ("error", S), ("update_time", TS),
    ),
    "receipt_statuses": _schema(
        ("ext_id", S), ("state", S), ("error_description", S), ("ts", TS),
    ),
    "sms_logs": _schema(
        ("sms_id", L), ("sms_type_id", I), ("uid", L), ("sms_phone", S), ("sms_text", S),
        ("sms_error_text", S), ("sms_send_datetime", TS),
    ),
    "gateway_replies": _schema(
        ("message_key", S), ("sms_id", L), ("gateway", S), ("body", S),
        ("transport_error", S), ("ts", TS),
    ),
    "resend_replies": _schema(
        ("sms_id", L), ("body", S), ("transport_error", S), ("ts", TS),
    ),
    "outbox": _schema(
        ("message_key", S), ("kind", S), ("uid", L), ("phone", S), ("text", S),
    ),
    "router_items": _schema(
        ("nasname", S), ("kind", S), ("item_id", S), ("position", L), ("name", S),
        ("comment", S), ("list", S),
    ),
    "networks": _schema(("tag", S), ("cidr", S)),
    "names": _schema(("first_name", S), ("country", S), ("gender", S)),
    "templates": _schema(("kind", S), ("variant", I), ("template", S)),
    "snapshot_manifest": _schema(
        ("run", S), ("destination", S), ("table", S), ("rows", L), ("ok", B),
    ),
    "snapshot_listing": _schema(
        ("destination", S), ("name", S), ("type", S), ("modified", TS),
    ),
}

# The billing tables a database snapshot copies.
BILLING_TABLES = (
    "users", "packets", "users_custom_fields", "bugh_uslugi_stat", "bugh_plategi_stat", "logs",
    "payment_orders", "addons_pay_api", "service_replies", "tickets_tickets",
    "logs_auth_cabinet", "radacct",
)
