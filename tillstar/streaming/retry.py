"""Second chance for transactions that arrived before their product's master row."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.operators import orders
from tillstar.operators.keys import with_keys
from tillstar.plans.warehouse import write_star
from tillstar.schemas import MASTER_COLUMNS
from tillstar.sources.order_registry import held_orders
from tillstar.sources.warehouse_tables import read_stored, skip_withdrawn
from tillstar.streaming.results import REFRESH_COLUMNS, RETRIED_LINES, refresh_unmatched


def retried_orders(unmatched: DataFrame, current_master: DataFrame, kept: DataFrame) -> DataFrame:
    """Sales of unmatched lines whose product now has a master row, first per order id.

    An order id in ``kept`` is not loaded again.
    """
    matched = unmatched.join(current_master.select(*MASTER_COLUMNS), "product_id", "inner")
    return orders.dedup_orders(matched).join(kept.select("order_id"), "order_id", "left_anti")


def retry_unmatched(spark: SparkSession, output: str, current_master: DataFrame,
                    warehouse: str | None = None) -> DataFrame:
    """Retry a stream's unmatched lines against the current master.

    Kept rows are loaded into the star at ``warehouse`` (by default the one below
    ``output``) and appended to ``retried_orders``, where the stream finds their ids;
    the retried lines no longer count as unmatched. After a stop at any point the next
    retry completes the work: an order id the star holds is not loaded again.
    Returns the kept rows.
    """
    base = output.rstrip("/")
    warehouse = warehouse or f"{base}/warehouse"
    load_id = f"retry-{uuid.uuid4().hex[:12]}"

    def stage(df: DataFrame, name: str) -> DataFrame:
        path = f"{base}/_staging/{load_id}/{name}"
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    unmatched = stage(skip_withdrawn(spark, warehouse, refresh_unmatched(spark, base)), "unmatched")
    kept = spark.read.parquet(f"{base}/refresh_kept").select("order_id")
    before = read_stored(spark, f"{base}/retried_orders")
    if before is not None:
        kept = kept.unionByName(before.select("order_id"))
    sales = stage(retried_orders(unmatched, current_master, kept), "sales")
    held = held_orders(spark, warehouse, sales)
    new = stage(with_keys(sales.join(held, "order_id", "left_anti")), "new_sales")
    write_star(new, warehouse, load_id)
    sales.select(*REFRESH_COLUMNS).write.mode("append").parquet(f"{base}/retried_orders")

    (unmatched.join(current_master.select("product_id"), "product_id", "left_semi")
     .select("source_file", "line_no").write.mode("append").parquet(f"{base}/{RETRIED_LINES}"))
    return spark.read.parquet(f"{base}/retried_orders").select(*REFRESH_COLUMNS)
