"""Strict, null-on-failure parsers for the delivered text fields.

ANSI mode stays on: nothing here raises on bad input.  Each parser checks the
shape with a regular expression first and then uses a ``try_`` conversion, so
a malformed value becomes null and the caller can name the reason.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillstar.functions.csv_fields import trim_blanks

INTEGER_TEXT = r"\A-?[0-9]+\z"
# MM/dd/yy HH:mm with two-digit parts; the year means 20yy.
ORDER_TS_TEXT = r"\A([0-9]{2})/([0-9]{2})/([0-9]{2}) ([0-9]{2}):([0-9]{2})\z"
# The same without padding, and with the year first.
LOOSE_ORDER_TS_TEXT = r"\A([0-9]{1,2})/([0-9]{1,2})/([0-9]{2}) ([0-9]{1,2}):([0-9]{2})\z"
ISO_ORDER_TS_TEXT = r"\A([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2})\z"
# Up to eight digits, an optional point with at most two decimals, optional sign.
PRICE_TEXT = r"\A[+-]?[0-9]{1,8}(\.[0-9]{0,2})?\z"


def parse_long(text: Column) -> Column:
    """Decimal integer (leading zeros allowed, optional minus) as bigint."""
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast("bigint"))


def parse_int(text: Column) -> Column:
    """Decimal integer as int; null when it does not fit."""
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast("int"))


def parse_order_ts(text: Column) -> Column:
    """``MM/dd/yy HH:mm`` as timestamp_ntz, independent of the session zone.

    The calendar check is exact: 30 February, month 13 and hour 24 give null.
    """
    # Once the shape matched, every part sits at a fixed position.
    def part(pos: int) -> Column:
        return F.substring(text, pos, 2).cast("int")
    ts = F.try_make_timestamp_ntz(F.lit(2000) + part(7), part(1), part(4),
                                  part(10), part(13), F.lit(0))
    return F.when(text.rlike(ORDER_TS_TEXT), ts)


def parse_any_order_ts(text: Column) -> Column:
    """An order time in any of the written forms: padded or not, or ``yyyy-MM-dd HH:mm``."""
    def parsed(pattern: str, first_year: int, year: int, month: int, day: int) -> Column:
        def part(group: int) -> Column:
            return F.regexp_extract(text, pattern, group).try_cast("int")
        return F.when(text.rlike(pattern), F.try_make_timestamp_ntz(
            F.lit(first_year) + part(year), part(month), part(day), part(4), part(5), F.lit(0)))
    return F.coalesce(parsed(LOOSE_ORDER_TS_TEXT, 2000, 3, 1, 2), parsed(ISO_ORDER_TS_TEXT, 0, 1, 2, 3))


def parse_price(text: Column) -> Column:
    """Price with every ``$`` removed, as decimal(10,2); null when unusable."""
    cleaned = trim_blanks(F.replace(text, F.lit("$"), F.lit("")))
    return F.when(cleaned.rlike(PRICE_TEXT), cleaned.try_cast("decimal(10,2)"))


def empty_to_null(text: Column) -> Column:
    """Empty text becomes null; anything else is kept."""
    return F.when(text != "", text)


def format_order_ts(ts: Column) -> Column:
    """timestamp_ntz back to ``MM/dd/yy HH:mm``, independent of the session zone."""
    text = F.format_string("%02d/%02d/%02d %02d:%02d", F.month(ts), F.dayofmonth(ts),
                           F.year(ts) % 100, F.hour(ts), F.minute(ts))
    return F.when(ts.isNotNull(), text)
