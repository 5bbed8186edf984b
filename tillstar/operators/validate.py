"""Typing and validation of delivered transaction and master lines.

Each data line gets typed columns and at most one ``reject_reason``; the first
failing check wins.  Bad lines are never dropped silently: they are routed to
quarantine tables with their raw text, and the load goes on.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.functions.csv_fields import trim_blanks
from tillstar.functions.parsing import (empty_to_null, parse_int, parse_long,
                                        parse_any_order_ts, parse_order_ts, parse_price)
from tillstar.sources.line_tables import split_lines

MAX_NAME_CHARS = 255
MAX_GENDER_CHARS = 10

FEED_RECORD_COLUMNS = ["source_file", "line_no", "received_at", "order_id", "order_ts",
                       "product_id", "customer_id", "customer_name", "gender", "quantity",
                       "reject_reason"]
MASTER_RECORD_COLUMNS = ["source_file", "line_no", "received_at", "product_id",
                         "product_name", "unit_price", "supplier_id", "supplier_name",
                         "store_id", "store_name", "reject_reason"]


def _first_failure(checks: list[tuple[Column, str]]) -> Column:
    """CASE over (failed, reason) pairs: the first failed check names the reason."""
    expr = None
    for failed, reason in checks:
        expr = F.when(failed, F.lit(reason)) if expr is None else expr.when(failed, F.lit(reason))
    return expr.otherwise(F.lit(None).cast("string"))


def _within(name: str, limit: int) -> Column:
    """The text unless it is longer than ``limit``: a failed field is null."""
    return F.when(F.length(name) <= limit, F.col(name))


def type_feed_fields(split: DataFrame, order_time: Callable[[Column], Column] = parse_order_ts) -> DataFrame:
    """Typed transaction columns and reject_reason from split lines (f0..f6, n_fields)."""
    t = {i: trim_blanks(F.col(f"f{i}")) for i in range(7)}
    typed = split.select(
        "source_file", "line_no", "received_at", "line", "n_fields",
        parse_long(t[0]).alias("order_id"),
        order_time(t[1]).alias("order_ts"),
        parse_long(t[2]).alias("product_id"),
        parse_long(t[3]).alias("customer_id"),
        empty_to_null(t[4]).alias("customer_name"),
        empty_to_null(t[5]).alias("gender"),
        parse_int(t[6]).alias("quantity"),
    )
    c = F.col
    reason = _first_failure([
        (c("n_fields") < 7, "too_few_fields"),
        (c("order_id").isNull(), "bad_order_id"),
        (c("order_ts").isNull(), "bad_order_ts"),
        (c("product_id").isNull(), "bad_product_id"),
        (c("customer_id").isNull(), "bad_customer_id"),
        (c("quantity").isNull(), "bad_quantity"),
        (F.coalesce(F.length("customer_name"), F.lit(0)) > MAX_NAME_CHARS, "name_too_long"),
        (F.coalesce(F.length("gender"), F.lit(0)) > MAX_GENDER_CHARS, "gender_too_long"),
    ])
    return typed.withColumn("reject_reason", reason).withColumns({
        "customer_name": _within("customer_name", MAX_NAME_CHARS),
        "gender": _within("gender", MAX_GENDER_CHARS)})


def feed_records_with_line(feed_lines: DataFrame) -> DataFrame:
    """Typed transaction lines with the raw line kept (for quarantine)."""
    return type_feed_fields(split_lines(feed_lines, with_count=True))


def recheck_rejects(rejects: DataFrame) -> DataFrame:
    """Rejected transaction lines checked again, with two faults mended.

    An order time may be written in any form that :func:`parse_any_order_ts` reads, and a
    customer name or gender that is too long counts as missing.
    """
    def unless_long(name: str, limit: int) -> Column:
        return F.when(F.length(trim_blanks(F.col(name))) > limit, "").otherwise(F.col(name))
    split = split_lines(rejects, with_count=True).withColumns(
        {"f4": unless_long("f4", MAX_NAME_CHARS), "f5": unless_long("f5", MAX_GENDER_CHARS)})
    return type_feed_fields(split, parse_any_order_ts)


def parse_feed_records(feed_lines: DataFrame) -> DataFrame:
    """One row per transaction data line: typed columns and reject_reason."""
    return feed_records_with_line(feed_lines).select(*FEED_RECORD_COLUMNS)


def valid_transactions(records: DataFrame) -> DataFrame:
    """Rows of parse_feed_records that passed every check."""
    return records.where(F.col("reject_reason").isNull())


def feed_rejects(feed_lines: DataFrame) -> DataFrame:
    """Quarantine rows: raw line and reason of every rejected transaction line."""
    return (feed_records_with_line(feed_lines)
            .where(F.col("reject_reason").isNotNull())
            .select("source_file", "line_no", "received_at", "line", "reject_reason"))


def type_master_fields(split: DataFrame) -> DataFrame:
    """Typed master columns and reject_reason from split lines (f0..f6, n_fields)."""
    t = {i: trim_blanks(F.col(f"f{i}")) for i in range(7)}
    typed = split.select(
        "source_file", "line_no", "received_at", "line", "n_fields",
        parse_long(t[0]).alias("product_id"),
        empty_to_null(t[1]).alias("product_name"),
        parse_price(t[2]).alias("unit_price"),
        parse_long(t[3]).alias("supplier_id"),
        empty_to_null(t[4]).alias("supplier_name"),
        parse_long(t[5]).alias("store_id"),
        empty_to_null(t[6]).alias("store_name"),
    )
    c = F.col

    def too_long(name: str) -> Column:
        return F.coalesce(F.length(name), F.lit(0)) > MAX_NAME_CHARS

    reason = _first_failure([
        (c("n_fields") < 7, "too_few_fields"),
        (c("product_id").isNull(), "bad_product_id"),
        (c("unit_price").isNull(), "bad_price"),
        (c("supplier_id").isNull(), "bad_supplier_id"),
        (c("store_id").isNull(), "bad_store_id"),
        (too_long("product_name") | too_long("supplier_name") | too_long("store_name"),
         "name_too_long"),
    ])
    return typed.withColumn("reject_reason", reason).withColumns(
        {name: _within(name, MAX_NAME_CHARS) for name in ("product_name", "supplier_name", "store_name")})


def master_records_with_line(master_lines: DataFrame) -> DataFrame:
    return type_master_fields(split_lines(master_lines, with_count=True))


def validate_master_records(master_lines: DataFrame) -> DataFrame:
    """One row per master data line: typed columns and reject_reason."""
    return master_records_with_line(master_lines).select(*MASTER_RECORD_COLUMNS)


def master_rejects(master_lines: DataFrame) -> DataFrame:
    """Quarantine rows: raw line and reason of every unusable master line."""
    return (master_records_with_line(master_lines)
            .where(F.col("reject_reason").isNotNull())
            .select("source_file", "line_no", "received_at", "line", "reject_reason"))
