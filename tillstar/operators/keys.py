"""Coordination-free surrogate keys.

A key is a 64-bit xxhash of the attribute tuple, computed where the row is
loaded: any writer derives the same key for the same tuple, so dimensions and
the fact can be written in parallel with no lookups or key counters.  Spark's
hash skips null inputs, so one null flag per attribute is hashed as well;
otherwise ``("x", null)`` and ``(null, "x")`` would share a key.  64-bit keys
can still collide (about 3e-4 for 1e8 tuples); the integrity audit reports a
key shared by different tuples.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillstar.functions.calendar import minute_key

# Attribute tuples that identify a dimension row.
CUSTOMER_ATTRIBUTES = ["customer_id", "customer_name", "gender"]
SUPPLIER_ATTRIBUTES = ["supplier_id", "supplier_name"]
STORE_ATTRIBUTES = ["store_id", "store_name"]
PRODUCT_ATTRIBUTES = ["product_id", "product_name", "supplier_id", "supplier_name",
                      "store_id", "store_name"]
DATE_ATTRIBUTES = ["order_ts"]


def surrogate_key(*columns: str) -> Column:
    """64-bit key of an attribute tuple; nulls in different positions differ."""
    values = [F.col(c) for c in columns]
    flags = [F.col(c).isNull() for c in columns]
    return F.xxhash64(*values, *flags)


def customer_key() -> Column:
    return surrogate_key(*CUSTOMER_ATTRIBUTES)


def supplier_key() -> Column:
    return surrogate_key(*SUPPLIER_ATTRIBUTES)


def store_key() -> Column:
    return surrogate_key(*STORE_ATTRIBUTES)


def product_key() -> Column:
    return surrogate_key(*PRODUCT_ATTRIBUTES)


def date_key() -> Column:
    """The minute itself as ``yyyyMMddHHmm``: exact, so it never collides."""
    return minute_key(F.col("order_ts"))


def with_keys(sales) -> "DataFrame":
    """The sales with all five dimension keys added."""
    return sales.withColumns({
        "customer_key": customer_key(),
        "supplier_key": supplier_key(),
        "store_key": store_key(),
        "product_key": product_key(),
        "date_key": date_key(),
    })
