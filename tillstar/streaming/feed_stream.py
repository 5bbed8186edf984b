"""Continuous intake and loading of delivered transaction files.

A file stream takes newly arrived files in arrival order, at most
``max_files_per_batch`` per micro-batch, and ``foreachBatch`` runs the same
DataFrame operators as the batch load on each micro-batch.  Every output of
batch ``b`` is written to its own ``batch_id=b`` partition (and the star to
load ``<name>-b``) by overwriting it, so a batch that is retried after a
failure replaces what a previous attempt left; with the checkpoint this gives
each file exactly one effect, across stops and restarts.

State across batches lives in written tables, not in executor memory: the
order ids kept so far are the ``kept_orders`` table, so a repeat is dropped
however late it arrives and no watermark applies.  Their ids are kept by range,
and a batch reads only the ranges it touches.  Ids in the stored fact and
among the retried orders count as kept too.

Outputs (``sinks``), each below ``output``:
  intake               typed records of every data line
  feed_rejects         rejected lines with raw text and reason
  unmatched            valid lines without a master row
  enriched_csv         enriched lines as CSV files (the live output)
  kept_orders          first row per order id over the whole stream
  warehouse            the star, loaded batch by batch
  load_metrics         per batch: files, lines, rejected, unmatched, duplicate, loaded
  late_monitor         per batch: valid lines, late ones, largest lag, earliest sale
  store_product_units, supplier_month_units, daily_store_revenue
                       per-batch deltas of maintained aggregates
  master_refresh       enrichment with only the master delivered by each
                       file's arrival, then order deduplication
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillstar.functions.calendar import lag_minutes
from tillstar.operators import enrich, orders, validate
from tillstar.operators.keys import with_keys
from tillstar.operators.master import first_per_key
from tillstar.plans.warehouse import run_concurrently, write_star
from tillstar.schemas import ARRIVAL_ORDER, MASTER_COLUMNS
from tillstar.session import few_listing_tasks
from tillstar.sources import delivered_files, order_registry
from tillstar.sources.warehouse_tables import read_stored, skip_withdrawn

ALL_SINKS = frozenset({
    "intake", "feed_rejects", "unmatched", "enriched_csv", "kept_orders", "warehouse",
    "load_metrics", "late_monitor", "store_product_units", "supplier_month_units",
    "daily_store_revenue", "master_refresh"})

# Sinks that need the order deduplication across batches.
_NEEDS_KEPT = {"kept_orders", "warehouse", "load_metrics", "store_product_units",
               "supplier_month_units", "daily_store_revenue"}
# Sinks that need only the typed records.
_OF_RECORDS = {"intake", "feed_rejects", "late_monitor"}

KEPT_IDS_SCHEMA = "order_id bigint, batch_id bigint, id_range bigint"

ENRICHED_CSV_SCHEMA = ("source_file string, line_no int, order_id bigint, "
                       "order_ts timestamp_ntz, product_id bigint, customer_id bigint, "
                       "customer_name string, gender string, quantity int, "
                       "product_name string, unit_price decimal(10,2), supplier_id bigint, "
                       "supplier_name string, store_id bigint, store_name string")
ENRICHED_CSV_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss", "header": "false"}


@dataclass
class FeedStream:
    """A restartable stream from a folder of delivered transaction files.

    ``master_lines`` returns the delivered master lines; it is called again
    for every batch, so master files delivered meanwhile are seen.
    """

    spark: SparkSession
    feed_folder: str
    master_lines: Callable[[SparkSession], DataFrame]
    output: str
    checkpoint: str
    max_files_per_batch: int = 100
    sinks: frozenset = ALL_SINKS
    name: str = "stream"
    warehouse: str | None = None
    _master_state: tuple = ()
    _with_ids: frozenset = frozenset()

    # ---- paths -------------------------------------------------------
    def table(self, name: str) -> str:
        return f"{self.output.rstrip('/')}/{name}"

    def _batch_path(self, name: str, batch_id: int) -> str:
        return f"{self.table(name)}/batch_id={batch_id}"

    def _write(self, df: DataFrame, name: str, batch_id: int, fmt: str = "parquet",
               options: dict | None = None) -> None:
        (df.write.mode("overwrite").options(**(options or {}))
         .format(fmt).save(self._batch_path(name, batch_id)))

    def _staging_path(self, name: str, batch_id: int) -> str:
        """Staging folder of a batch step.

        Two slots alternate, so staged data never outgrows two batches
        however long the stream runs; a retried batch stages afresh.
        """
        return f"{self.output.rstrip('/')}/_staging/slot={batch_id % 2}/{name}"

    def _stage(self, df: DataFrame, name: str, batch_id: int) -> DataFrame:
        path = self._staging_path(name, batch_id)
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def _kept_ids(self, name: str, batch_id: int) -> DataFrame | None:
        """(order_id, id_range) that earlier batches kept in ``name`` (never this batch's own).

        An output folder without ids by range gets them once, from the kept rows themselves.
        """
        # Once there are ids, their columns need not be looked up in the files for every batch.
        ids = read_stored(self.spark, self.table(f"{name}_ids"), KEPT_IDS_SCHEMA if name in self._with_ids else None)
        if ids is None:
            kept = read_stored(self.spark, self.table(name))
            if kept is None:
                return None
            self._write_ids(kept.where(F.col("batch_id") != batch_id), name, -1)
            ids = read_stored(self.spark, self.table(f"{name}_ids"))
        if ids is not None:
            self._with_ids |= {name}
        return ids.where(F.col("batch_id") != batch_id) if ids is not None else None

    def _write_ids(self, kept: DataFrame, name: str, batch_id: int) -> None:
        (order_registry.by_range(kept).write.mode("overwrite").partitionBy("id_range")
         .parquet(self._batch_path(f"{name}_ids", batch_id)))

    def warehouse_location(self) -> str:
        return self.warehouse or self.table("warehouse")

    # ---- running -----------------------------------------------------
    def _query(self):
        files = delivered_files.stream_files(self.spark, self.feed_folder,
                                             self.max_files_per_batch)
        return (files.writeStream.foreachBatch(self.process_batch)
                .option("checkpointLocation", self.checkpoint))

    def run_available(self) -> StreamingQuery:
        """Process every file present now, batch by batch, then stop."""
        with few_listing_tasks(self.spark):
            q = self._query().trigger(availableNow=True).start()
            q.awaitTermination()
        return q

    def start(self, processing_time: str = "1 minute") -> StreamingQuery:
        """Keep watching the folder, starting a batch every ``processing_time``."""
        return self._query().trigger(processingTime=processing_time).start()

    # ---- one micro-batch --------------------------------------------
    def process_batch(self, files: DataFrame, batch_id: int) -> None:
        """Write every sink's part of one batch; steps that don't need each other run at once."""
        sinks = self.sinks
        parsed = validate.feed_records_with_line(delivered_files.lines_of_files(files))
        if len(sinks) == 1 and sinks <= _OF_RECORDS:
            # With one reader, storing the records first would only cost time.
            self._write_record_sinks(_typed_once(parsed), batch_id)
            return
        if "feed_rejects" not in sinks:
            parsed = parsed.drop("line")
        if sinks <= _OF_RECORDS:
            self._write_record_sinks(self._stage(parsed, "records", batch_id), batch_id)
            return
        records, first_master = run_concurrently(lambda: self._stage(parsed, "records", batch_id),
                                                 lambda: self._current_master(batch_id))
        run_concurrently(lambda: self._write_record_sinks(records, batch_id),
                         lambda: self._write_matched_sinks(files, records, first_master, batch_id))

    def _write_record_sinks(self, records: DataFrame, batch_id: int) -> None:
        sinks = self.sinks
        if "intake" in sinks:
            self._write(records.select(*validate.FEED_RECORD_COLUMNS), "intake", batch_id)
        if "feed_rejects" in sinks:
            self._write(records.where(F.col("reject_reason").isNotNull())
                        .select("source_file", "line_no", "received_at", "line", "reject_reason"),
                        "feed_rejects", batch_id)
        if "late_monitor" in sinks:
            self._write(late_batch_profile(validate.valid_transactions(records)), "late_monitor", batch_id)

    def _write_matched_sinks(self, files: DataFrame, records: DataFrame, first_master: DataFrame, batch_id: int) -> None:
        sinks = self.sinks
        valid = validate.valid_transactions(records).select(*enrich.TRANSACTION_LINE_COLUMNS)
        first_master = master_of_batch(first_master, valid)
        if "master_refresh" in sinks:
            self._master_refresh(valid, first_master, batch_id)
        matched_sinks = sinks & ({"unmatched", "enriched_csv"} | _NEEDS_KEPT)
        if not matched_sinks:
            return
        flagged = enrich.with_match_flag(valid, first_master.select(*MASTER_COLUMNS))
        if len(matched_sinks) > 1 or sinks & _NEEDS_KEPT:
            flagged = self._stage(flagged, "flagged", batch_id)
        enriched = flagged.where(F.col("matched")).drop("matched")

        if "unmatched" in sinks:
            self._write(flagged.where(~F.col("matched"))
                        .select(*enrich.TRANSACTION_LINE_COLUMNS), "unmatched", batch_id)
        if "enriched_csv" in sinks:
            self._write(enriched_csv_rows(enriched), "enriched_csv", batch_id, "csv",
                        ENRICHED_CSV_OPTIONS)
        if not sinks & _NEEDS_KEPT:
            return

        if "warehouse" in sinks:
            enriched = skip_withdrawn(self.spark, self.warehouse_location(), enriched)
        kept = self._keep(enriched, "kept_orders", batch_id)
        steps = [lambda: self._write_ids(kept, "kept_orders", batch_id)]
        if "warehouse" in sinks:
            steps.append(lambda: write_star(with_keys(kept), self.warehouse_location(), self._load_id(batch_id)))
        if "load_metrics" in sinks:
            steps.append(lambda: self._write(batch_metrics(files, records, flagged, kept), "load_metrics", batch_id))
        steps += [lambda name=name, delta=delta: self._write(delta, name, batch_id)
                  for name, delta in aggregate_deltas(kept).items() if name in sinks]
        run_concurrently(*steps)

    def _current_master(self, batch_id: int) -> DataFrame:
        """First valid master row per product, from the master files present now.

        The folder is listed for every batch; the master is parsed again only
        when its set of files changed since the batch that staged it.
        """
        lines = self.master_lines(self.spark)
        signature = tuple(sorted(lines.inputFiles()))
        if self._master_state and self._master_state[0] == signature:
            return self.spark.read.parquet(self._master_state[1])
        master_records = validate.validate_master_records(lines)
        staged = self._stage(first_valid_master(master_records), "master", batch_id)
        self._master_state = (signature, self._staging_path("master", batch_id))
        return staged

    def _keep(self, enriched: DataFrame, name: str, batch_id: int) -> DataFrame:
        """Write this batch's new orders to ``name``; returns the written orders, whose ids are still to be written."""
        new = self._keep_new_orders(enriched, name, batch_id)
        self._write(new, name, batch_id)
        return self.spark.read.schema(new.schema).parquet(self._batch_path(name, batch_id))

    def _keep_new_orders(self, enriched: DataFrame, history_table: str,
                         batch_id: int) -> DataFrame:
        """First row per order id in this batch, unless the id is already held.

        Ids are held by earlier batches, by retried orders and, when the stream
        loads a warehouse, by its stored fact. Only the id ranges of this batch are read.
        """
        first = first_per_key(enriched, "order_id", [F.col(c).asc() for c in ARRIVAL_ORDER])
        sales = orders.add_sale_attributes(first)
        sales = self._stage(sales, f"new_{history_table}", batch_id)
        earlier = self._kept_ids(history_table, batch_id)
        held = [order_registry.in_ranges_of(earlier, sales) if earlier is not None else None,
                read_stored(self.spark, self.table("retried_orders"))]
        if "warehouse" in self.sinks:
            held.append(order_registry.held_orders(self.spark, self.warehouse_location(), sales, self._load_id(batch_id)))
        for ids in held:
            if ids is not None:
                seen = ids.select("order_id").join(sales.select("order_id"), "order_id", "left_semi")
                sales = sales.join(seen, "order_id", "left_anti")
        return sales

    def _load_id(self, batch_id: int) -> str:
        return f"{self.name}-{batch_id:08d}"

    def _master_refresh(self, valid: DataFrame, first_master: DataFrame, batch_id: int) -> None:
        asof = self._stage(enrich_as_delivered(valid, first_master), "as_delivered", batch_id)
        matched = asof.where(F.col("matched")).drop("matched")
        run_concurrently(
            lambda: self._write(asof.where(~F.col("matched")).select(*enrich.TRANSACTION_LINE_COLUMNS),
                                "refresh_unmatched", batch_id),
            lambda: self._write_ids(self._keep(matched, "refresh_kept", batch_id), "refresh_kept", batch_id))


def _typed_once(records: DataFrame) -> DataFrame:
    """The same rows, built before any filter on them: Spark would otherwise parse each line once more for the filter."""
    return records.select(F.inline(F.array(F.struct(*records.columns))))


def master_of_batch(master: DataFrame, valid: DataFrame) -> DataFrame:
    """The master rows of the products in ``valid``, to be joined without passing through the driver.

    Only the batch's product ids are broadcast. The master itself would otherwise be sent again for
    every batch, which grows with the number of batches times that of products.
    """
    ids = valid.select("product_id").distinct()
    return master.join(F.broadcast(ids), "product_id", "left_semi").select(*master.columns).hint("merge")


def first_valid_master(master_records: DataFrame) -> DataFrame:
    """First valid master row per product with the time it was delivered."""
    valid = master_records.where(F.col("reject_reason").isNull())
    first = first_per_key(valid, "product_id", [F.col(c).asc() for c in ARRIVAL_ORDER])
    return first.select(*MASTER_COLUMNS, F.col("received_at").alias("master_received_at"))


def enrich_as_delivered(valid: DataFrame, first_master: DataFrame) -> DataFrame:
    """Valid lines with the master row that had been delivered when their file arrived.

    The first valid row of a product is also its earliest, so a line is
    matched exactly when that row arrived no later than the line's file.
    """
    m = first_master.withColumnRenamed("product_id", "_pid")
    joined = valid.join(m, (F.col("product_id") == F.col("_pid"))
                        & (F.col("master_received_at") <= F.col("received_at")), "left")
    return (joined.withColumn("matched", F.col("_pid").isNotNull())
            .select(*enrich.ENRICHED_COLUMNS, "matched"))


def late_batch_profile(valid: DataFrame) -> DataFrame:
    lag = lag_minutes(F.col("received_at"), F.col("order_ts"))
    return valid.withColumn("_lag", lag).agg(
        F.count(F.lit(1)).alias("n_valid"),
        F.count(F.when(F.col("_lag") > 1440, 1)).alias("n_late_day"),
        F.max("_lag").alias("max_lag_minutes"),
        F.min("order_ts").alias("min_order_ts"))


def batch_metrics(files: DataFrame, records: DataFrame, flagged: DataFrame,
                  kept: DataFrame) -> DataFrame:
    """One row of line counts for the batch; the four outcomes add up to n_lines.

    The inputs are tagged and counted in a single aggregation job.
    """
    def tagged(df: DataFrame, tag: Column) -> DataFrame:
        return df.select(tag.alias("tag"))
    parts = [
        tagged(files, F.lit("n_files")),
        tagged(records, F.when(F.col("reject_reason").isNotNull(), "n_rejected")
               .otherwise("valid")),
        tagged(flagged, F.when(F.col("matched"), "matched").otherwise("n_unmatched")),
        tagged(kept, F.lit("n_loaded")),
    ]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)

    def n(*tags: str) -> Column:
        return F.count(F.when(F.col("tag").isin(*tags), 1))
    return union.agg(
        n("n_files").alias("n_files"), n("n_rejected", "valid").alias("n_lines"),
        n("n_rejected").alias("n_rejected"), n("n_unmatched").alias("n_unmatched"),
        (n("matched") - n("n_loaded")).alias("n_duplicate"), n("n_loaded").alias("n_loaded"))


def aggregate_deltas(kept: DataFrame) -> dict[str, DataFrame]:
    """What this batch's newly kept sales add to each maintained aggregate."""
    return {
        "store_product_units": kept.groupBy("store_id", "product_id").agg(
            F.sum("quantity").cast("bigint").alias("store_total")),
        "supplier_month_units": kept.groupBy("supplier_id", "supplier_name", "month").agg(
            F.sum("quantity").cast("bigint").alias("monthly_sales")),
        "daily_store_revenue": kept.groupBy("order_date", "store_id").agg(
            F.count(F.lit(1)).alias("n_orders"),
            F.sum("quantity").cast("bigint").alias("total_units"),
            F.sum("revenue").cast("decimal(38,2)").alias("total_sales")),
    }


def enriched_csv_rows(enriched: DataFrame) -> DataFrame:
    return enriched.select("source_file", "line_no", "order_id", "order_ts", "product_id",
                           "customer_id", "customer_name", "gender", "quantity",
                           "product_name", "unit_price", "supplier_id", "supplier_name",
                           "store_id", "store_name")
