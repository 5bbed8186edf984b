"""Enrichment of transactions with their product's current master row.

The join is a many-to-one equi-join on the integer product id.  No broadcast
is forced: the master side is reduced by a shuffle first, and adaptive
execution turns the join into a broadcast only when that reduced side's
measured size is under ``spark.sql.adaptive.autoBroadcastJoinThreshold``.
Beyond it the join stays a sort-merge join whose hot product partitions
(one product can hold a large share of all sales) are split by adaptive
skew-join handling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.schemas import MASTER_ATTRIBUTES

TRANSACTION_LINE_COLUMNS = ["source_file", "line_no", "received_at", "order_id", "order_ts",
                            "product_id", "customer_id", "customer_name", "gender", "quantity"]
ENRICHED_COLUMNS = TRANSACTION_LINE_COLUMNS + MASTER_ATTRIBUTES


def enrich_transactions(valid_tx: DataFrame, master: DataFrame) -> DataFrame:
    """Every valid transaction joined to its product's master attributes.

    Nothing is deduplicated: repeated lines and repeated order ids all stay.
    """
    return (valid_tx.join(master.select("product_id", *MASTER_ATTRIBUTES), "product_id", "inner")
            .select(*ENRICHED_COLUMNS))


def unmatched_transactions(valid_tx: DataFrame, master: DataFrame) -> DataFrame:
    """Valid transactions whose product has no usable master row."""
    return (valid_tx.join(master.select("product_id"), "product_id", "left_anti")
            .select(*TRANSACTION_LINE_COLUMNS))


def with_match_flag(valid_tx: DataFrame, master: DataFrame) -> DataFrame:
    """Valid transactions with master attributes (null when unmatched) and ``matched``.

    One left join serves jobs that need both the enriched and the unmatched
    rows, so the transactions are scanned and shuffled once.
    """
    m = master.select("product_id", *MASTER_ATTRIBUTES).withColumn("_matched", F.lit(True))
    return (valid_tx.join(m, "product_id", "left")
            .withColumn("matched", F.coalesce(F.col("_matched"), F.lit(False)))
            .select(*ENRICHED_COLUMNS, "matched"))
