"""Reduction of the delivered product master to one row per product."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstar.schemas import ARRIVAL_ORDER, MASTER_ATTRIBUTES, MASTER_COLUMNS


def arrival_key():
    """Sortable struct of the arrival order of a delivered line."""
    return F.struct(*[F.col(c) for c in ARRIVAL_ORDER])


def first_per_key(df: DataFrame, key: str | list[str], order: list) -> DataFrame:
    """Keep the first row per key under ``order``.

    ``row_number() == 1`` lets Spark insert a partial per-partition group
    limit before the shuffle, so at most one row per key and map task is
    exchanged, however hot the key.
    """
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn("_rank", F.row_number().over(w))
            .where(F.col("_rank") == 1).drop("_rank"))


def current_master(master_records: DataFrame) -> DataFrame:
    """One row per product id: its first valid master row in arrival order.

    Rejected lines never win; a later row for the same id, even with another
    price or name, is ignored.
    """
    valid = master_records.where(F.col("reject_reason").isNull())
    first = first_per_key(valid, "product_id", [F.col(c).asc() for c in ARRIVAL_ORDER])
    return first.select(*MASTER_COLUMNS)


def master_key_conflicts(master_records: DataFrame) -> DataFrame:
    """Products whose valid master rows disagree in any attribute."""
    valid = master_records.where(F.col("reject_reason").isNull())
    version = F.struct(*[F.col(c) for c in MASTER_ATTRIBUTES])
    grouped = valid.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct(version).alias("n_versions"),
        F.min_by("unit_price", arrival_key()).alias("first_price"),
        F.max_by("unit_price", arrival_key()).alias("last_price"),
        F.min("unit_price").alias("min_price"),
        F.max("unit_price").alias("max_price"),
    )
    return grouped.where(F.col("n_versions") >= 2)


def master_price_history(master_records: DataFrame) -> DataFrame:
    """Every distinct valid price of each product, when it first arrived, and
    whether it is the price the warehouse uses (the first valid row's).

    Used to audit price changes delivered in later master files, which the
    warehouse deliberately does not apply to its products.
    """
    valid = master_records.where(F.col("reject_reason").isNull())
    per_price = valid.groupBy("product_id", "unit_price").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.min_by(F.struct("received_at", "source_file", "line_no"), arrival_key()).alias("_first"))
    current = current_master(master_records).select(
        "product_id", F.col("unit_price").alias("_current_price"))
    return (per_price.join(current, "product_id")
            .select("product_id", "unit_price", "n_lines",
                    F.col("_first.received_at").alias("first_received_at"),
                    F.col("_first.source_file").alias("first_source_file"),
                    (F.col("unit_price") == F.col("_current_price")).alias("in_use")))
