"""Readers for what a :class:`~tillstar.streaming.feed_stream.FeedStream` wrote."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.operators import validate
from tillstar.plans import warehouse
from tillstar.sources.warehouse_tables import read_stored
from tillstar.streaming.feed_stream import ENRICHED_CSV_OPTIONS, ENRICHED_CSV_SCHEMA


def _table(spark: SparkSession, output: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{output.rstrip('/')}/{name}")


def intake(spark: SparkSession, output: str) -> DataFrame:
    """Typed records of every data line with the batch that took it."""
    return _table(spark, output, "intake").select(
        F.col("batch_id").cast("bigint"), *validate.FEED_RECORD_COLUMNS)


def feed_rejects(spark: SparkSession, output: str) -> DataFrame:
    return _table(spark, output, "feed_rejects").select(
        "source_file", "line_no", "line", "reject_reason")


def unmatched(spark: SparkSession, output: str) -> DataFrame:
    return _table(spark, output, "unmatched").select(
        "source_file", "line_no", "order_id", "order_ts", "product_id", "customer_id", "quantity")


def enriched_csv(spark: SparkSession, output: str) -> DataFrame:
    """The enriched CSV output read back with its schema."""
    df = (spark.read.schema(ENRICHED_CSV_SCHEMA).options(**ENRICHED_CSV_OPTIONS)
          .csv(f"{output.rstrip('/')}/enriched_csv"))
    return df.select(*[c.strip().split(" ")[0] for c in ENRICHED_CSV_SCHEMA.split(", ")])


def kept_orders(spark: SparkSession, output: str) -> DataFrame:
    return _table(spark, output, "kept_orders").select(
        "order_id", F.col("batch_id").cast("bigint"), "source_file", "line_no", "order_ts",
        "product_id", "customer_id", "quantity", "unit_price")


def load_metrics(spark: SparkSession, output: str) -> DataFrame:
    return _table(spark, output, "load_metrics").select(
        F.col("batch_id").cast("bigint"), "n_files", "n_lines", "n_rejected", "n_unmatched",
        "n_duplicate", "n_loaded")


def late_monitor(spark: SparkSession, output: str) -> DataFrame:
    return _table(spark, output, "late_monitor").select(
        F.col("batch_id").cast("bigint"), "n_valid", "n_late_day", "max_lag_minutes",
        "min_order_ts")


def store_product_units(spark: SparkSession, output: str) -> DataFrame:
    """Units per store and product: the per-batch deltas summed."""
    return (_table(spark, output, "store_product_units").groupBy("store_id", "product_id")
            .agg(F.sum("store_total").cast("bigint").alias("store_total")))


def supplier_month_units(spark: SparkSession, output: str) -> DataFrame:
    return (_table(spark, output, "supplier_month_units")
            .groupBy("supplier_id", "supplier_name", "month")
            .agg(F.sum("monthly_sales").cast("bigint").alias("monthly_sales")))


def daily_store_revenue(spark: SparkSession, output: str) -> DataFrame:
    return (_table(spark, output, "daily_store_revenue").groupBy("order_date", "store_id")
            .agg(F.sum("n_orders").cast("bigint").alias("n_orders"),
                 F.sum("total_units").cast("bigint").alias("total_units"),
                 F.sum("total_sales").cast("decimal(38,2)").alias("total_sales")))


RETRIED_LINES = "retried_lines"
REFRESH_COLUMNS = ["order_id", "source_file", "line_no", "order_ts", "product_id",
                   "customer_id", "quantity", "product_name", "unit_price", "supplier_id",
                   "store_id"]


def master_refresh(spark: SparkSession, output: str) -> DataFrame:
    """Orders kept by the enrichment with the master as delivered at each arrival."""
    return _table(spark, output, "refresh_kept").select(*REFRESH_COLUMNS)


def refresh_unmatched(spark: SparkSession, output: str) -> DataFrame:
    """Lines that had no master row when they arrived and were not retried with success since."""
    lines = _table(spark, output, "refresh_unmatched")
    retried = read_stored(spark, f"{output.rstrip('/')}/{RETRIED_LINES}")
    return lines if retried is None else lines.join(retried, ["source_file", "line_no"], "left_anti").select(*lines.columns)


def warehouse_sales(spark: SparkSession, output: str) -> DataFrame:
    """The star loaded by the stream, joined back (one row per stored sale)."""
    return warehouse.sales_wide(spark, f"{output.rstrip('/')}/warehouse")
