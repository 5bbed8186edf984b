"""Profiles of the delivered feed and of the loaded sales."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.functions.calendar import lag_minutes


def late_arrivals(valid_tx: DataFrame) -> DataFrame:
    """How late valid transactions arrive after their sale, per year and month of sale."""
    lag = lag_minutes(F.col("received_at"), F.col("order_ts"))
    return (valid_tx.withColumn("_lag", lag)
            .groupBy(F.year("order_ts").alias("year"), F.month("order_ts").alias("month"))
            .agg(F.count(F.lit(1)).alias("n_lines"),
                 F.count(F.when(F.col("_lag") > 1440, 1)).alias("n_late_day"),
                 F.count(F.when(F.col("_lag") > 43200, 1)).alias("n_late_month"),
                 F.max("_lag").alias("max_lag_minutes"),
                 F.count(F.when(F.col("_lag") < 0, 1)).alias("n_negative")))


def file_contents(feed_lines: DataFrame) -> DataFrame:
    """Per delivered file: arrival, number of data lines and a content fingerprint.

    The fingerprint is two sums of 31-bit hashes of (line number, line) over
    the lines after the header: it depends on the lines and their order, and
    sums combine per task before the shuffle, so no file's lines are ever
    gathered in one place.
    """
    body = feed_lines.where(F.col("line_no") > 1)
    bound = F.lit(2**31)
    return body.groupBy("source_file").agg(
        F.min("received_at").alias("received_at"),
        F.count(F.lit(1)).alias("n_lines"),
        F.sum(F.pmod(F.xxhash64("line_no", "line"), bound)).alias("_h1"),
        F.sum(F.pmod(F.hash("line_no", "line"), bound)).alias("_h2"))


def redelivered_files(feed_lines: DataFrame) -> DataFrame:
    """Files whose data lines repeat an earlier delivered file exactly.

    Files with equal fingerprints are candidates; the earliest file of each
    fingerprint is found by a grouped ``min_by`` (combined per task, so even
    a content shared by a large share of all files never gathers in one
    task).  Each candidate is then compared line by line with that earliest
    file, so a fingerprint collision never reports a file.
    """
    files = file_contents(feed_lines)
    key = ["n_lines", "_h1", "_h2"]
    first = files.groupBy(*key).agg(
        F.min_by(F.struct("source_file", "received_at"),
                 F.struct("received_at", "source_file")).alias("_orig"))
    candidates = (files.join(first, key)
                  .where(F.col("source_file") != F.col("_orig.source_file"))
                  .select("source_file", "received_at", "n_lines",
                          F.col("_orig.source_file").alias("original_file"),
                          F.col("_orig.received_at").alias("original_received_at")))
    body = feed_lines.where(F.col("line_no") > 1).select("source_file", "line_no", "line")
    copy = body.join(candidates.select("source_file", "original_file"), "source_file")
    original = body.select(F.col("source_file").alias("original_file"), "line_no",
                           F.col("line").alias("_original_line"))
    equal = (copy.join(original, ["original_file", "line_no"])
             .where(F.col("line") == F.col("_original_line"))
             .groupBy("source_file").agg(F.count(F.lit(1)).alias("_equal")))
    return (candidates.join(equal, "source_file")
            .where(F.col("_equal") == F.col("n_lines"))
            .select("source_file", "received_at", "original_file", "original_received_at",
                    "n_lines"))


def customer_name_history(sales: DataFrame) -> DataFrame:
    """Customers whose sales carry more than one (name, gender), first and latest."""
    version = F.struct("customer_name", "gender")
    when_sold = F.struct("order_ts", "order_id")
    grouped = sales.groupBy("customer_id").agg(
        F.count_distinct(version).alias("n_versions"),
        F.count(F.lit(1)).alias("n_sales"),
        F.min_by(version, when_sold).alias("_first"),
        F.max_by(version, when_sold).alias("_last"))
    return grouped.where(F.col("n_versions") >= 2).select(
        "customer_id", "n_versions", "n_sales",
        F.col("_first.customer_name").alias("first_name"),
        F.col("_first.gender").alias("first_gender"),
        F.col("_last.customer_name").alias("last_name"),
        F.col("_last.gender").alias("last_gender"))


def unmatched_product_demand(unmatched: DataFrame) -> DataFrame:
    """Demand held back by missing master rows, per product id."""
    return unmatched.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_distinct("order_id").alias("n_orders"),
        F.sum("quantity").cast("bigint").alias("total_units"),
        F.min("order_ts").alias("first_order_ts"),
        F.max("order_ts").alias("last_order_ts"),
        F.max("received_at").alias("last_received_at"))
