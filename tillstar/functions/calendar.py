"""Calendar attributes of a sale time (timestamp_ntz, no zone conversion)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def order_date(ts: Column) -> Column:
    return ts.cast("date")


def is_weekend(ts: Column) -> Column:
    """True on Saturday and Sunday (Spark numbers Sunday 1 and Saturday 7)."""
    return F.dayofweek(ts.cast("date")).isin(1, 7)


def date_parts(ts: Column) -> dict[str, Column]:
    """order_date, day, month, quarter, year and is_weekend of ``ts``."""
    return {
        "order_date": order_date(ts),
        "day": F.dayofmonth(ts),
        "month": F.month(ts),
        "quarter": F.quarter(ts),
        "year": F.year(ts),
        "is_weekend": is_weekend(ts),
    }


def minute_key(ts: Column) -> Column:
    """Exact minute key ``yyyyMMddHHmm`` as bigint: distinct per minute in any session zone."""
    key = F.year(ts).cast("bigint")
    for part in (F.month(ts), F.dayofmonth(ts), F.hour(ts), F.minute(ts)):
        key = key * 100 + part
    return key


def lag_minutes(received_at: Column, order_ts: Column) -> Column:
    """Whole minutes (rounded down) from a wall-clock sale time read as UTC to arrival."""
    ordered = (F.unix_date(order_ts.cast("date")).cast("bigint") * 86400
               + F.hour(order_ts) * 3600 + F.minute(order_ts) * 60 + F.second(order_ts))
    seconds = F.unix_timestamp(received_at) - ordered
    return F.floor(seconds / 60).cast("bigint")
