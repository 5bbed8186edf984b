"""Warehouse loads: validate, enrich, deduplicate and write the star.

Both loads take delivered lines (``source_file, line_no, received_at, line``)
for transactions and master data, whether they come from the line tables or
from folders of CSV files, and a warehouse folder.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.operators import enrich, master, orders, star, validate
from tillstar.operators.keys import with_keys
from tillstar.schemas import STAR_SCHEMAS, STAR_TABLES
from tillstar.sources import order_registry
from tillstar.sources import warehouse_tables as wt

BATCH_LOAD_ID = "full"

# Columns a load returns: the stored star joined back.
LOAD_RESULT_COLUMNS = ["order_id", "order_ts", "year", "month", "customer_id", "customer_name",
                       "gender", "product_id", "product_name", "supplier_id", "supplier_name",
                       "store_id", "store_name", "quantity", "unit_price", "revenue"]


def run_concurrently(*steps: Callable[[], object]) -> list:
    """Run independent Spark jobs from separate driver threads and wait for all.

    Small jobs leave executor slots idle; submitting independent writes
    together lets the scheduler fill them.  The first failure is raised.
    """
    with ThreadPoolExecutor(max_workers=len(steps)) as pool:
        futures = [pool.submit(step) for step in steps]
        return [f.result() for f in futures]


def prepare_sales(feed_lines: DataFrame, master_lines: DataFrame, warehouse: str,
                  load_id: str, side: str) -> DataFrame:
    """Validate, quarantine, enrich and deduplicate; returns the staged, keyed sales.

    Side tables written as attempt ``side``: feed and master rejects with their raw
    line and reason, and the unmatched transactions for a later retry. Lines of withdrawn
    files are skipped.
    """
    spark = feed_lines.sparkSession
    wt.open_log(spark, warehouse)
    feed_lines = wt.skip_withdrawn(spark, warehouse, feed_lines)
    records, master_records = run_concurrently(
        lambda: wt.write_staging(validate.feed_records_with_line(feed_lines),
                                 warehouse, "feed_records", load_id),
        lambda: wt.write_staging(validate.master_records_with_line(master_lines),
                                 warehouse, "master_records", load_id))
    current = master.current_master(master_records)
    valid = validate.valid_transactions(records)
    _, _, flagged = run_concurrently(
        lambda: wt.write_load(records.where(F.col("reject_reason").isNotNull()), warehouse,
                              "feed_rejects", side),
        lambda: wt.write_load(master_records.where(F.col("reject_reason").isNotNull()),
                              warehouse, "master_rejects", side),
        lambda: wt.write_staging(enrich.with_match_flag(valid, current), warehouse,
                                 "matched_transactions", load_id))
    sales = orders.dedup_orders(flagged.where(F.col("matched")).drop("matched"))
    _, keyed = run_concurrently(
        lambda: wt.write_load(flagged.where(~F.col("matched")), warehouse,
                              "unmatched_transactions", side),
        lambda: wt.write_staging(with_keys(sales), warehouse, "sales", load_id))
    return keyed


def write_star(keyed_sales: DataFrame, warehouse: str, load_id: str,
               side: tuple[list[str], list[str]] = ([], []), replace_all: bool = False) -> None:
    """Store sales as load ``load_id``: the five dimensions, then the fact.

    Readers see them once all tables are written; an earlier attempt at the
    same load is replaced in that moment. A dimension row is written only for a
    tuple (key and attributes) that no other load stores. Rows of the earlier
    attempt that sales of other loads point at stay. ``side`` names attempts at side tables
    that count, or no longer count, from the same moment on. With ``replace_all`` the sales
    replace those of all loads.
    """
    spark = keyed_sales.sparkSession
    wt.open_log(spark, warehouse)
    live = wt.live_attempts(spark, warehouse)
    earlier = wt.star_attempts(live) if replace_all else [attempt for attempt in live if wt.load_of(attempt) == load_id]
    attempt = wt.new_attempt(load_id)
    existing = read_star(spark, warehouse) if len(earlier) < len(live) and not replace_all else None
    tables = star.star_tables(keyed_sales)

    def write_dimension(name: str) -> None:
        rows, cols = tables[name], star.DIMENSION_COLUMNS[name]
        if existing is not None:
            stored = existing[name]
            if earlier:
                in_use = existing["fact_sales"].where(F.col("load_id") != load_id).select(cols[0])
                rows = rows.union(stored.where(F.col("load_id") == load_id).select(*cols)
                                  .join(in_use, cols[0], "left_semi")).distinct()
            same = [F.col(f"r.{c}").eqNullSafe(F.col(f"s.{c}")) for c in cols]
            rows = rows.alias("r").join(stored.where(F.col("load_id") != load_id).select(*cols).alias("s"), same, "left_anti")
        wt.write_load(rows, warehouse, name, attempt)

    run_concurrently(*[lambda n=name: write_dimension(n) for name in STAR_TABLES[:-1]])
    # The fact and its flat copy come from the same rows, after every dimension.
    run_concurrently(
        lambda: wt.write_load(tables["fact_sales"], warehouse, "fact_sales", attempt),
        lambda: wt.write_load(keyed_sales, warehouse, "sales_wide", attempt),
        lambda: wt.write_load(order_registry.by_range(keyed_sales), warehouse, "order_ids", attempt))
    added, replaced = side
    wt.finish_load(spark, warehouse, [attempt, *added], [*earlier, *replaced])


def read_star(spark: SparkSession, warehouse: str) -> dict[str, DataFrame]:
    return {name: wt.read_table(spark, warehouse, name) for name in STAR_SCHEMAS}


def sales_wide(spark: SparkSession, warehouse: str) -> DataFrame:
    """The stored fact joined to its dimensions: one flat row per stored sale."""
    return star.join_star(read_star(spark, warehouse))


def flat_sales(spark: SparkSession, warehouse: str) -> DataFrame:
    """The flat copy of the stored sales that reports scan (equal to :func:`sales_wide`).

    Each load writes it from the rows its fact came from; both are read once
    the load has finished.
    Reports then read one table, pruned to the columns and years they use,
    instead of joining five dimensions every time.
    """
    from tillstar.schemas import SALES_WIDE_COLUMNS
    flat = wt.read_table(spark, warehouse, "sales_wide")
    return flat.select(*SALES_WIDE_COLUMNS)


def load_warehouse_batch(spark: SparkSession, feed_lines: DataFrame, master_lines: DataFrame,
                         warehouse: str) -> DataFrame:
    """Full load into ``warehouse``; returns the stored star joined back.

    It replaces what an earlier full load stored, in one step at its end, so
    running the job twice, or again after a failure at any point, leaves the
    same tables. Sales that other loads and streams added stay, and their
    order ids are not stored again.
    """
    side = wt.new_attempt(BATCH_LOAD_ID, "s")
    keyed = prepare_sales(feed_lines, master_lines, warehouse, BATCH_LOAD_ID, side)
    if any(wt.load_of(attempt) != BATCH_LOAD_ID for attempt in wt.live_attempts(spark, warehouse)):
        held = order_registry.held_orders(spark, warehouse, keyed, except_load=BATCH_LOAD_ID)
        keyed = wt.write_staging(keyed.join(held, "order_id", "left_anti"), warehouse,
                                 "new_sales", BATCH_LOAD_ID)
    write_star(keyed, warehouse, BATCH_LOAD_ID, ([side], [wt.unnumbered_side(BATCH_LOAD_ID)]))
    return sales_wide(spark, warehouse)


def load_warehouse_from_folders(spark: SparkSession, feed_folder: str, master_folder: str,
                                warehouse: str) -> DataFrame:
    """Full load from folders of delivered transaction and master CSV files."""
    from tillstar.sources.delivered_files import read_delivered_lines
    return load_warehouse_batch(spark, read_delivered_lines(spark, feed_folder),
                                read_delivered_lines(spark, master_folder), warehouse)


def load_warehouse_incremental(spark: SparkSession, feed_lines: DataFrame,
                               master_lines: DataFrame, warehouse: str,
                               held_order_ids: DataFrame | None = None,
                               load_id: str | None = None) -> DataFrame:
    """Append newly delivered sales to an existing warehouse.

    Order ids held by the stored fact (from other loads) or listed in
    ``held_order_ids`` are skipped.  Retrying the same ``load_id`` replaces
    only that load's rows; loading the same files again adds nothing.
    Returns the added sales.
    """
    load_id = load_id or f"inc-{uuid.uuid4().hex[:12]}"
    side = wt.new_attempt(load_id, "s")
    sales = prepare_sales(feed_lines, master_lines, warehouse, load_id, side)
    held = order_registry.held_orders(spark, warehouse, sales, except_load=load_id)
    if held_order_ids is not None:
        held = held.unionByName(held_order_ids.select("order_id"))
    keyed = wt.write_staging(sales.join(held, "order_id", "left_anti"), warehouse,
                             "new_sales", load_id)
    write_star(keyed, warehouse, load_id, ([side], [wt.unnumbered_side(load_id)]))
    return keyed.select(*orders.SKIP_LOADED_COLUMNS)


def create_warehouse(spark: SparkSession, warehouse: str, reset: bool = False) -> DataFrame:
    """Create the six empty star tables; with ``reset`` existing rows are replaced.

    Repeatable: without ``reset`` stored tables are kept as they are.
    Returns one row per table with its location and row count.
    """
    wt.open_log(spark, warehouse)
    for name, schema in STAR_SCHEMAS.items():
        empty = spark.createDataFrame([], schema)
        mode = "overwrite" if reset else "ignore"
        (empty.write.mode(mode).option("partitionOverwriteMode", "static")
         .partitionBy(*wt.partitions_of(name)).parquet(wt.table_location(warehouse, name)))
    counts = [wt.read_table(spark, warehouse, name)
              .agg(F.count(F.lit(1)).alias("n_rows"))
              .select(F.lit(name).alias("table_name"),
                      F.lit(wt.table_location(warehouse, name)).alias("location"), "n_rows")
              for name in STAR_SCHEMAS]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def reconcile_load(spark: SparkSession, warehouse: str, held_order_ids: DataFrame,
                   load_id: str = BATCH_LOAD_ID) -> DataFrame:
    """Lines and units of a stored load by outcome; all five outcomes present.

    Reads what the load staged: every data line with its reject reason, the
    valid lines with their match flag, and the kept sales.  A kept sale whose
    order id is in ``held_order_ids`` counts as already loaded.  Tagged rows
    of the three tables are counted in one aggregation.
    """
    base = f"{warehouse.rstrip('/')}/_staging/{load_id}"
    records = spark.read.parquet(f"{base}/feed_records")
    flagged = spark.read.parquet(f"{base}/matched_transactions")
    kept = spark.read.parquet(f"{base}/sales")
    held = held_order_ids.select("order_id").withColumn("_held", F.lit(True))
    tagged = (records.where(F.col("reject_reason").isNotNull())
              .select(F.lit("rejected").alias("tag"), "quantity")
              .unionByName(flagged.select(
                  F.when(F.col("matched"), "matched").otherwise("unmatched").alias("tag"),
                  "quantity"))
              .unionByName(kept.join(held, "order_id", "left").select(
                  F.when(F.col("_held"), "already_loaded").otherwise("loaded").alias("tag"),
                  "quantity")))
    per_tag = tagged.groupBy("tag").agg(F.count(F.lit(1)).alias("n"),
                                        F.sum("quantity").cast("bigint").alias("units"))
    wide = per_tag.groupBy().pivot("tag", ["rejected", "unmatched", "matched",
                                           "already_loaded", "loaded"]).agg(
        F.first("n").alias("n"), F.first("units").alias("units"))

    def n(tag: str):
        return F.coalesce(F.col(f"{tag}_n"), F.lit(0)).cast("bigint")

    def units(tag: str):
        return F.col(f"{tag}_units")

    kept_n = n("already_loaded") + n("loaded")
    kept_units = F.coalesce(units("already_loaded"), F.lit(0)) + F.coalesce(units("loaded"), F.lit(0))
    dup_n = n("matched") - kept_n
    dup_units = F.when(dup_n > 0, F.coalesce(units("matched"), F.lit(0)) - kept_units)
    def outcome(name: str, lines, total_units):
        return F.struct(F.lit(name).alias("outcome"), lines.alias("n_lines"),
                        total_units.cast("bigint").alias("total_units"))

    rows = F.array(
        outcome("rejected", n("rejected"), units("rejected")),
        outcome("unmatched", n("unmatched"), units("unmatched")),
        outcome("duplicate", dup_n, dup_units),
        outcome("already_loaded", n("already_loaded"), units("already_loaded")),
        outcome("loaded", n("loaded"), units("loaded")))
    return wide.select(F.inline(rows))
