"""Order-level rules: first arrival wins, repeats are reported, loaded ids skipped."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstar.functions.calendar import date_parts
from tillstar.operators.master import arrival_key, first_per_key
from tillstar.schemas import ARRIVAL_ORDER, SALES_COLUMNS

TRANSACTION_CONTENT = ["order_ts", "product_id", "customer_id", "customer_name",
                       "gender", "quantity"]

SKIP_LOADED_COLUMNS = ["order_id", "order_ts", "product_id", "customer_id",
                       "customer_name", "gender", "quantity", "product_name",
                       "unit_price", "revenue", "supplier_id", "supplier_name",
                       "store_id", "store_name"]

OUTCOMES = ["rejected", "unmatched", "duplicate", "already_loaded", "loaded"]


def revenue(quantity="quantity", unit_price="unit_price"):
    """Exact revenue: quantity times unit price as decimal(21,2)."""
    return F.col(quantity).cast("decimal(10,0)") * F.col(unit_price)


def add_sale_attributes(df: DataFrame) -> DataFrame:
    """Revenue and calendar attributes of each sale."""
    parts = date_parts(F.col("order_ts"))
    return df.withColumns({**parts, "revenue": revenue()})


def dedup_orders(enriched: DataFrame) -> DataFrame:
    """The sales: the first enriched row per order id in arrival order."""
    first = first_per_key(enriched, "order_id", [F.col(c).asc() for c in ARRIVAL_ORDER])
    return add_sale_attributes(first).select(*SALES_COLUMNS)


def duplicate_orders(valid_tx: DataFrame) -> DataFrame:
    """Order ids on two or more valid lines, and whether their contents differ."""
    content = F.struct(*[F.col(c) for c in TRANSACTION_CONTENT])
    first = F.min_by(F.struct("source_file", "line_no"), arrival_key())
    grouped = valid_tx.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_distinct("source_file").alias("n_files"),
        F.count_distinct(content).alias("n_versions"),
        first.alias("_first"),
    )
    return (grouped.where(F.col("n_lines") >= 2)
            .select("order_id", "n_lines", "n_files", "n_versions",
                    F.col("_first.source_file").alias("first_source_file"),
                    F.col("_first.line_no").alias("first_line_no")))


def skip_loaded_orders(sales: DataFrame, loaded_ids: DataFrame) -> DataFrame:
    """Sales whose order id is not yet held by the warehouse."""
    return (sales.join(loaded_ids.select("order_id"), "order_id", "left_anti")
            .select(*SKIP_LOADED_COLUMNS))


def classify_lines(records: DataFrame, master: DataFrame) -> DataFrame:
    """Each data line with ``stage``: rejected, unmatched, duplicate or kept.

    Kept lines are the ones the sales keep for their order id.  Only matched
    lines compete for an order id; the others are spread over the window's
    partitions by a hash of their position instead of piling onto a null key.
    """
    m = master.select("product_id").withColumn("_has_master", F.lit(True))
    x = records.join(m, "product_id", "left")
    valid = F.col("reject_reason").isNull()
    matched = valid & F.coalesce(F.col("_has_master"), F.lit(False))
    x = x.withColumn("_matched", matched)
    w = Window.partitionBy(F.when(F.col("_matched"), F.col("order_id")),
                           F.when(~F.col("_matched"), F.xxhash64("source_file", "line_no"))
                           ).orderBy(*[F.col(c).asc() for c in ARRIVAL_ORDER])
    ranked = x.withColumn("_rank", F.row_number().over(w))
    stage = (F.when(~valid, "rejected").when(~F.col("_matched"), "unmatched")
             .when(F.col("_rank") > 1, "duplicate").otherwise("kept"))
    return ranked.withColumn("stage", stage).drop("_has_master", "_matched", "_rank")


def line_outcomes(records: DataFrame, master: DataFrame, loaded_ids: DataFrame) -> DataFrame:
    """Each data line with its final ``outcome`` (one of :data:`OUTCOMES`)."""
    staged = classify_lines(records, master)
    kept = staged.where(F.col("stage") == "kept")
    held = loaded_ids.select("order_id").withColumn("_held", F.lit(True))
    kept = (kept.join(held, "order_id", "left")
            .withColumn("outcome", F.when(F.col("_held"), "already_loaded").otherwise("loaded"))
            .drop("_held"))
    other = staged.where(F.col("stage") != "kept").withColumn("outcome", F.col("stage"))
    return kept.unionByName(other).drop("stage")


def load_outcome_counts(records: DataFrame, master: DataFrame, loaded_ids: DataFrame) -> DataFrame:
    """Lines and units per outcome; all five outcomes always present."""
    spark = records.sparkSession
    counts = (line_outcomes(records, master, loaded_ids).groupBy("outcome")
              .agg(F.count(F.lit(1)).alias("n_lines"),
                   F.sum("quantity").cast("bigint").alias("total_units")))
    labels = spark.createDataFrame([(o,) for o in OUTCOMES], "outcome string")
    return (labels.join(F.broadcast(counts), "outcome", "left")
            .select("outcome", F.coalesce("n_lines", F.lit(0)).cast("bigint").alias("n_lines"),
                    "total_units"))
