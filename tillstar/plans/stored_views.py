"""Report views that are stored with the warehouse.

A view's definition is SQL text over the stored sales. Any session that opens
the warehouse can register the views and query them by name; Spark resolves
the text anew for every query, so a view shows the sales stored at that time.
No metastore is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.sources import warehouse_tables as wt

VIEW_LOG = "_views"
VIEW_SCHEMA = "number long, view_name string, definition string"

# The three report views; ``sales`` is the flat copy of the stored sales.
REPORT_VIEWS = {
    "store_product_units": """
        SELECT store_id, product_id, CAST(sum(quantity) AS BIGINT) AS store_total
        FROM sales GROUP BY store_id, product_id""",
    "supplier_month_units": """
        SELECT supplier_id, supplier_name, month, CAST(sum(quantity) AS BIGINT) AS monthly_sales
        FROM sales GROUP BY supplier_id, supplier_name, month""",
    "customer_store_month_sales": """
        SELECT month, store_id, customer_id, customer_name, count(DISTINCT product_id) AS unique_products,
               CAST(sum(revenue) AS DECIMAL(38,2)) AS total_sales
        FROM sales GROUP BY month, store_id, customer_id, customer_name""",
}

LIVE_SALES = """
    sales AS (
        SELECT * FROM parquet.`{warehouse}/sales_wide` WHERE load_id IN (
            SELECT load_id FROM parquet.`{warehouse}/{log}`
            GROUP BY load_id HAVING NOT bool_or(coalesce(is_retired, false))))"""


def _definitions(spark: SparkSession, warehouse: str) -> dict[str, str | None]:
    """The latest definition of each view ever stored; None for dropped ones."""
    log = wt.read_stored(spark, wt.table_location(warehouse, VIEW_LOG), VIEW_SCHEMA)
    if log is None:
        return {}
    latest = log.groupBy("view_name").agg(F.max(F.struct("number", "definition")).alias("last"))
    return {r["view_name"]: r["last"]["definition"] for r in latest.collect()}


def _record(spark: SparkSession, warehouse: str, definitions: dict[str, str | None]) -> None:
    location = wt.table_location(warehouse, VIEW_LOG)
    log = wt.read_stored(spark, location, VIEW_SCHEMA)
    number = (log.agg(F.max("number")).first()[0] or 0) + 1 if log is not None else 1
    (spark.createDataFrame([(number, *entry) for entry in definitions.items()], VIEW_SCHEMA).coalesce(1)
     .write.mode("append").parquet(location))


def store_views(spark: SparkSession, warehouse: str, definitions: dict[str, str] | None = None) -> None:
    """Create or replace views: SQL text by name, by default the three report views."""
    _record(spark, warehouse, definitions or REPORT_VIEWS)


def drop_views(spark: SparkSession, warehouse: str, *names: str) -> None:
    """Remove views from the warehouse and from this session; absent ones are ignored, tables stay."""
    stored = {name: None for name in names if _definitions(spark, warehouse).get(name)}
    if stored:
        _record(spark, warehouse, stored)
    for name in names:
        spark.catalog.dropTempView(name)


def register_views(spark: SparkSession, warehouse: str) -> list[str]:
    """Make the warehouse's views known to ``spark``; returns their names.

    The warehouse needs at least one stored sale, from which Spark takes the columns.
    """
    sales = LIVE_SALES.format(warehouse=warehouse.rstrip("/"), log=wt.LOAD_LOG)
    views = {name: text for name, text in _definitions(spark, warehouse).items() if text}
    for name, text in views.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW `{name}` AS WITH {sales} {text}")
    return sorted(views)


def view_totals(spark: SparkSession) -> DataFrame:
    """Rows and summed measure of each of the three report views, read by name."""
    measures = {"store_product_units": "store_total", "supplier_month_units": "monthly_sales",
                "customer_store_month_sales": "total_sales"}
    return spark.sql(" UNION ALL ".join(
        f"SELECT '{name}' AS view_name, count(*) AS n_rows, CAST(coalesce(sum({measure}), 0) AS DECIMAL(38,2)) AS total "
        f"FROM `{name}`" for name, measure in measures.items()))
