"""Text rules of the billing data: flags, numbers kept as text, phones, names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Attribute values are text. Arithmetic reads a value by its leading numeric
# prefix after leading spaces, so '10%' is 10 and '' or 'abc' is 0.
NUMBER_PREFIX = r"^ *([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))"
# Wide enough for any amount or identifier kept as text, with eight exact decimals.
NUMBER_TYPE = "decimal(28,8)"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def has_text(col: Column | str) -> Column:
    """Neither NULL nor the empty string."""
    c = _c(col)
    return c.isNotNull() & (c != "")


def is_off(col: Column | str) -> Column:
    """A text flag is off when NULL or exactly '0'; '' and '0.00' count as on."""
    c = _c(col)
    return c.isNull() | (c == "0")


def numeric_prefix(col: Column | str) -> Column:
    """The value's leading number as an exact decimal; no number gives 0, NULL stays NULL."""
    c = _c(col)
    digits = F.regexp_extract(c, NUMBER_PREFIX, 1)
    parsed = F.when(digits == "", F.lit(0).cast(NUMBER_TYPE)).otherwise(
        digits.try_cast(NUMBER_TYPE)
    )
    return F.when(c.isNull(), F.lit(None).cast(NUMBER_TYPE)).otherwise(
        F.coalesce(parsed, F.lit(0).cast(NUMBER_TYPE))
    )


def json_object(body: Column, schema: str) -> Column:
    """The fields ``schema`` of a text that is exactly one JSON object; NULL for anything else, text after it included."""
    found = F.from_json(F.concat(F.lit("["), body, F.lit("]")), f"array<struct<{schema}>>")
    # As the argument of a function the parsed text is used twice but parsed once.
    return F.get(F.transform(F.array(found), lambda items: F.when(F.size(items) == 1, F.get(items, 0))), 0)


def given_name(fio: Column | str) -> Column:
    """Text of ``fio`` after its first space, or all of it when it has none."""
    c = _c(fio)
    pos = F.locate(" ", c)
    return F.when(pos == 0, c).otherwise(c.substr(pos + 1, F.length(c)))


def first_word(col: Column | str) -> Column:
    """Text up to the first space."""
    return F.substring_index(_c(col), " ", 1)


def strip_one_plus(col: Column | str) -> Column:
    """Drop one leading '+': '++7' becomes '+7', '7000' stays."""
    return F.regexp_replace(_c(col), r"^\+", "")


def template_variant(key: Column, seed: str, variants: int = 10) -> Column:
    """A stable template choice: first 8 hex digits of md5(key ':' seed) modulo ``variants``."""
    digest = F.md5(F.concat(key, F.lit(":" + str(seed))))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % variants).cast("int")
