"""Ids of stored orders, kept by range.

Order ids grow over time, so a load mostly brings ids of one or two ranges, and
late sales add a few older ones. Looking up only those ranges bounds the work per
load, however many orders the warehouse holds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.sources import warehouse_tables as wt

RANGE_BITS = 24
# A load that touches more ranges looks up all of them.
MAX_RANGES = 1000


def id_range() -> Column:
    return F.shiftright("order_id", RANGE_BITS)


def by_range(orders: DataFrame) -> DataFrame:
    """(order_id, id_range), dealt and sorted so that each range is written by one task."""
    return (orders.select("order_id", id_range().alias("id_range"))
            .repartition("id_range").sortWithinPartitions("id_range", "order_id"))


def in_ranges_of(ids: DataFrame, orders: DataFrame) -> DataFrame:
    """The rows of ``ids`` (with column id_range) in the ranges that ``orders`` touches.

    ``orders`` is read once for this, so it should be a stored table.
    """
    ranges = [r[0] for r in orders.select(id_range()).distinct().limit(MAX_RANGES + 1).collect()]
    return ids.where(F.col("id_range").isin(ranges)) if len(ranges) <= MAX_RANGES else ids


def held_orders(spark: SparkSession, warehouse: str, orders: DataFrame, except_load: str | None = None) -> DataFrame:
    """(order_id) of the stored orders in the ranges of ``orders``, without those of load ``except_load``."""
    held = in_ranges_of(wt.read_table(spark, warehouse, "order_ids"), orders).select("order_id", "load_id")
    # Loads stored before ids were kept by range have no suffix; theirs are in the fact alone.
    older = [load for load in wt.live_attempts(spark, warehouse) if wt.load_of(load) == load]
    if older:
        fact = wt.read_table(spark, warehouse, "fact_sales").where(F.col("load_id").isin(older))
        held = held.union(fact.select("order_id", "load_id"))
    return held.where(F.col("load_id") != except_load).select("order_id") if except_load else held.select("order_id")
