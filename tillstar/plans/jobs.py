"""Ready-to-run jobs over a folder of delivered tables.

Each job takes a session and the folder holding ``pos_feed.parquet``,
``product_master.parquet`` and ``loaded_orders.parquet`` and returns a
DataFrame.  Reports read a warehouse that the batch load writes once per
input folder below the session's shared scratch folder; later reports in
the same session reuse it instead of loading again.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.operators import audit, enrich, master, orders, validate
from tillstar.operators.star import DIMENSION_COLUMNS, FACT_COLUMNS
from tillstar.plans import approx, forecast, insights, profiles, reports, returns, warehouse
from tillstar.session import new_scratch_dir, scratch_path
from tillstar.sources import line_tables as lt
from tillstar.sources import warehouse_tables as wt
from tillstar.sources.enriched_files import write_enriched_files

_MANIFEST = "_load_manifest"


def feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lt.pos_feed(spark, tables_dir)


def master_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lt.product_master(spark, tables_dir)


def table_signature(spark: SparkSession, tables_dir: str, *names: str) -> str:
    """Changes whenever a file of the named tables is added, removed or replaced."""
    files = [tuple(r) for name in names for r in
             spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .load(lt.table_path(tables_dir, name)).select("path", "length", "modificationTime").collect()]
    return hashlib.sha256(repr((tables_dir, sorted(files))).encode()).hexdigest()[:16]


def _records(spark: SparkSession, tables_dir: str, name: str, parse) -> DataFrame:
    """The parsed lines of one delivered table, written once per state of the table.

    Parsing is the costly step, and reading the written records keeps Catalyst
    from evaluating the parse twice (once inside a pushed-down validity filter,
    once for the columns).
    """
    location = scratch_path(spark, "records", table_signature(spark, tables_dir, name))
    if wt.read_stored(spark, f"{location}/{_MANIFEST}") is None:
        parse(lt.read_table(spark, tables_dir, name)).write.mode("overwrite").parquet(f"{location}/{name}")
        _mark_complete(spark, location, tables_dir)
    return spark.read.parquet(f"{location}/{name}")


def _mark_complete(spark: SparkSession, location: str, tables_dir: str) -> None:
    (spark.createDataFrame([(tables_dir,)], "tables_dir string")
     .write.mode("overwrite").parquet(f"{location}/{_MANIFEST}"))


def feed_records_with_line(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _records(spark, tables_dir, "pos_feed", validate.feed_records_with_line)


def master_records_with_line(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _records(spark, tables_dir, "product_master", validate.master_records_with_line)


def feed_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed_records_with_line(spark, tables_dir).select(*validate.FEED_RECORD_COLUMNS)


def valid_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validate.valid_transactions(feed_records(spark, tables_dir))


def master_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return master_records_with_line(spark, tables_dir).select(*validate.MASTER_RECORD_COLUMNS)


def current_master_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    return master.current_master(master_records(spark, tables_dir))


def enriched(spark: SparkSession, tables_dir: str) -> DataFrame:
    return enrich.enrich_transactions(valid_transactions(spark, tables_dir),
                                      current_master_of(spark, tables_dir))


def unmatched(spark: SparkSession, tables_dir: str) -> DataFrame:
    return enrich.unmatched_transactions(valid_transactions(spark, tables_dir),
                                         current_master_of(spark, tables_dir))


def sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return orders.dedup_orders(enriched(spark, tables_dir))


# --- the stored warehouse -------------------------------------------------

def warehouse_of(spark: SparkSession, tables_dir: str) -> str:
    """Location of the batch-loaded warehouse for ``tables_dir``, loading it if needed.

    A manifest written after the last table marks a complete load; without
    it (first use, or an interrupted load) the load runs again from scratch.
    """
    location = scratch_path(spark, "warehouses", table_signature(spark, tables_dir, "pos_feed", "product_master"))
    if wt.read_stored(spark, f"{location}/{_MANIFEST}") is None:
        warehouse.load_warehouse_batch(spark, feed(spark, tables_dir),
                                       master_lines(spark, tables_dir), location)
        _mark_complete(spark, location, tables_dir)
    return location


def sales_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    return warehouse.sales_wide(spark, warehouse_of(spark, tables_dir))


def flat_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flat copy of the stored sales, the input of every report."""
    return warehouse.flat_sales(spark, warehouse_of(spark, tables_dir))


def stored_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sales as staged by the batch load (dedup_orders with keys)."""
    location = warehouse_of(spark, tables_dir)
    return spark.read.parquet(f"{location}/_staging/{warehouse.BATCH_LOAD_ID}/sales")


def star(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return warehouse.read_star(spark, warehouse_of(spark, tables_dir))


# --- jobs -----------------------------------------------------------------

def parse_feed_records_job(spark, tables_dir):
    return feed_records(spark, tables_dir)


def _rejects(records: DataFrame) -> DataFrame:
    return (records.where(F.col("reject_reason").isNotNull())
            .select("source_file", "line_no", "received_at", "line", "reject_reason"))


def feed_rejects_job(spark, tables_dir):
    return _rejects(feed_records_with_line(spark, tables_dir))


def validate_master_records_job(spark, tables_dir):
    return master_records(spark, tables_dir)


def master_rejects_job(spark, tables_dir):
    return _rejects(master_records_with_line(spark, tables_dir))


def current_master_job(spark, tables_dir):
    return current_master_of(spark, tables_dir)


def master_key_conflicts_job(spark, tables_dir):
    return master.master_key_conflicts(master_records(spark, tables_dir))


def master_price_history_job(spark, tables_dir):
    return master.master_price_history(master_records(spark, tables_dir))


def enrich_transactions_job(spark, tables_dir):
    return enriched(spark, tables_dir)


def unmatched_transactions_job(spark, tables_dir):
    return unmatched(spark, tables_dir)


def dedup_orders_job(spark, tables_dir):
    return sales(spark, tables_dir)


def duplicate_orders_job(spark, tables_dir):
    return orders.duplicate_orders(valid_transactions(spark, tables_dir))


def skip_loaded_orders_job(spark, tables_dir):
    return orders.skip_loaded_orders(sales(spark, tables_dir), lt.loaded_orders(spark, tables_dir))


def load_outcome_counts_job(spark, tables_dir):
    """Reconcile the batch load of ``tables_dir`` against the order ids loaded before."""
    return warehouse.reconcile_load(spark, warehouse_of(spark, tables_dir),
                                    lt.loaded_orders(spark, tables_dir))


def late_arrivals_job(spark, tables_dir):
    return profiles.late_arrivals(valid_transactions(spark, tables_dir))


def redelivered_files_job(spark, tables_dir):
    return profiles.redelivered_files(feed(spark, tables_dir))


def unmatched_product_demand_job(spark, tables_dir):
    return profiles.unmatched_product_demand(unmatched(spark, tables_dir))


def customer_name_history_job(spark, tables_dir):
    return profiles.customer_name_history(stored_sales(spark, tables_dir))


def sales_totals_job(spark, tables_dir):
    return reports.sales_totals(stored_sales(spark, tables_dir))


def load_warehouse_batch_job(spark, tables_dir):
    location = new_scratch_dir(spark, "warehouse")
    wide = warehouse.load_warehouse_batch(spark, feed(spark, tables_dir),
                                          master_lines(spark, tables_dir), location)
    return wide.select("order_id", "order_ts", "year", "month", "customer_id",
                       "customer_name", "gender", "product_id", "product_name",
                       "supplier_id", "supplier_name", "store_id", "store_name",
                       "quantity", "unit_price", "revenue")


def load_warehouse_incremental_job(spark, tables_dir):
    location = new_scratch_dir(spark, "warehouse")
    warehouse.create_warehouse(spark, location)
    return warehouse.load_warehouse_incremental(
        spark, feed(spark, tables_dir), master_lines(spark, tables_dir), location,
        held_order_ids=lt.loaded_orders(spark, tables_dir))


def write_enriched_files_job(spark, tables_dir):
    """Write the enriched transactions as CSV files into a fresh folder; returns the lines."""
    folder = new_scratch_dir(spark, "enriched")
    return write_enriched_files(enriched(spark, tables_dir), f"{folder}/out")


def create_warehouse_job(spark, tables_dir):
    return warehouse.create_warehouse(spark, new_scratch_dir(spark, "warehouse"), reset=True)


def sales_wide_job(spark, tables_dir):
    return sales_wide(spark, tables_dir)


def _dimension_with_counts(spark, tables_dir, name: str) -> DataFrame:
    """A stored dimension with ``n_sales``, the stored sales carrying each row."""
    tables = star(spark, tables_dir)
    key = DIMENSION_COLUMNS[name][0]
    counts = tables["fact_sales"].groupBy(key).agg(F.count(F.lit(1)).alias("n_sales"))
    return (tables[name].select(*DIMENSION_COLUMNS[name]).join(counts, key, "left")
            .withColumn("n_sales", F.coalesce("n_sales", F.lit(0)).cast("bigint")))


def dim_customer_job(spark, tables_dir):
    return _dimension_with_counts(spark, tables_dir, "dim_customer")


def dim_supplier_job(spark, tables_dir):
    return _dimension_with_counts(spark, tables_dir, "dim_supplier")


def dim_store_job(spark, tables_dir):
    return _dimension_with_counts(spark, tables_dir, "dim_store")


def dim_product_job(spark, tables_dir):
    return _dimension_with_counts(spark, tables_dir, "dim_product")


def dim_date_job(spark, tables_dir):
    return _dimension_with_counts(spark, tables_dir, "dim_date")


def fact_sales_job(spark, tables_dir):
    return star(spark, tables_dir)["fact_sales"].select(*FACT_COLUMNS)


def surrogate_keys_job(spark, tables_dir):
    """Every stored dimension row with its table name, key and attribute tuple as JSON."""
    tables = star(spark, tables_dir)
    parts = [tables[name].select(F.lit(name).alias("dimension"),
                                 F.col(cols[0]).alias("surrogate_key"),
                                 F.to_json(F.struct(*cols[1:])).alias("attributes"))
             for name, cols in DIMENSION_COLUMNS.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def integrity_audit_job(spark, tables_dir):
    return audit.integrity_audit(star(spark, tables_dir))


def register_report_views_job(spark, tables_dir):
    return reports.register_report_views(flat_sales(spark, tables_dir))


def price_change_impact_job(spark, tables_dir):
    return insights.price_change_impact(stored_sales(spark, tables_dir), master_records(spark, tables_dir))


def products_bought_together_job(spark, tables_dir):
    return insights.products_bought_together(stored_sales(spark, tables_dir))


def late_order_repairs_job(spark, tables_dir):
    return insights.late_order_repairs(valid_transactions(spark, tables_dir), stored_sales(spark, tables_dir))


def store_delivery_health_job(spark, tables_dir):
    return insights.store_delivery_health(lt.read_table(spark, tables_dir, "store_uploads"), feed(spark, tables_dir),
                                          enriched(spark, tables_dir))


def forecast_product_demand_job(spark, tables_dir):
    return forecast.forecast_product_demand(stored_sales(spark, tables_dir))


def predict_customer_return_job(spark, tables_dir):
    return returns.predict_customer_return(stored_sales(spark, tables_dir))


def _on_wide(report):
    def job(spark, tables_dir):
        sales = report(flat_sales(spark, tables_dir))
        if report.__name__ in reports.REPORT_VIEWS:
            sales.createOrReplaceTempView(report.__name__)
        return sales
    job.__name__ = f"{report.__name__}_job"
    job.__doc__ = report.__doc__
    return job


store_month_revenue_job = _on_wide(reports.store_month_revenue)
daily_store_revenue_job = _on_wide(reports.daily_store_revenue)
top_products_per_store_job = _on_wide(reports.top_products_per_store)
customer_year_revenue_job = _on_wide(reports.customer_year_revenue)
weekend_weekday_revenue_job = _on_wide(reports.weekend_weekday_revenue)
gender_month_revenue_job = _on_wide(reports.gender_month_revenue)
supplier_quarter_pivot_job = _on_wide(reports.supplier_quarter_pivot)
store_product_revenue_rollup_job = _on_wide(reports.store_product_revenue_rollup)
supplier_product_share_job = _on_wide(reports.supplier_product_share)
supplier_quarter_month_revenue_job = _on_wide(reports.supplier_quarter_month_revenue)
supplier_product_month_rollup_job = _on_wide(reports.supplier_product_month_rollup)
weekend_top_products_job = _on_wide(reports.weekend_top_products)
product_quarter_revenue_pivot_job = _on_wide(reports.product_quarter_revenue_pivot)
product_quantity_anomalies_job = _on_wide(reports.product_quantity_anomalies)
store_product_units_job = _on_wide(reports.store_product_units)
store_product_month_revenue_job = _on_wide(reports.store_product_month_revenue)
supplier_month_units_job = _on_wide(reports.supplier_month_units)
top_customers_by_revenue_job = _on_wide(reports.top_customers_by_revenue)
customer_store_month_sales_job = _on_wide(reports.customer_store_month_sales)
slice_sales_job = _on_wide(reports.slice_sales)
approx_customers_per_store_month_job = _on_wide(approx.approx_customers_per_store_month)
approx_products_per_customer_year_job = _on_wide(approx.approx_products_per_customer_year)
approx_quantity_quantiles_job = _on_wide(approx.approx_quantity_quantiles)
approx_top_products_job = _on_wide(approx.approx_top_products)
approx_customers_per_year_job = _on_wide(approx.approx_customers_per_year)
