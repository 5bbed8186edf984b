"""Monthly sales statements to suppliers.

A sale belongs to the month in which its line arrived, so a late one enters the
next statement and an issued statement never changes. Statements lie in a folder
per month and supplier; months that were issued are left alone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.sources.warehouse_tables import read_stored

STATEMENT_SCHEMA = ("sale_month date, product_id long, n_sales long, units long, revenue decimal(38,2), "
                    "statement_month date, supplier_id long")
STATEMENT_COLUMNS = ["supplier_id", "statement_month", "sale_month", "product_id", "n_sales", "units", "revenue"]
ISSUED = "_issued"


def statement_lines(orders: DataFrame) -> DataFrame:
    """One row per supplier, month of arrival (UTC), month of sale and product."""
    arrival_day = F.date_from_unix_date(F.floor(F.unix_micros("received_at") / 86_400_000_000).cast("int"))
    return (orders.groupBy("supplier_id", F.trunc(arrival_day, "month").alias("statement_month"),
                           F.trunc(F.col("order_ts").cast("date"), "month").alias("sale_month"), "product_id")
            .agg(F.count("*").alias("n_sales"), F.sum("quantity").cast("long").alias("units"),
                 F.sum(F.col("quantity").cast("decimal(10,0)") * F.col("unit_price")).cast("decimal(38,2)").alias("revenue")))


def issue_statements(spark: SparkSession, orders: DataFrame, folder: str, before: dt.date | None = None) -> DataFrame:
    """Write the statements of all months that were not issued yet; returns all issued ones.

    ``orders`` has the kept orders with received_at. ``before`` is the first day of the current
    month, which is still open; without it every month with orders is closed. The months of a run
    are recorded once their files are written; a run that stopped before is repeated as a whole.
    """
    issued = read_stored(spark, f"{folder}/{ISSUED}", "month date, run string")
    done = {r["month"]: r["run"] for r in issued.collect()} if issued is not None else {}
    lines = statement_lines(orders)
    months = [r[0] for r in lines.select("statement_month").distinct().collect()
              if r[0] not in done and (before is None or r[0] < before)]
    if months:
        run = f"run-{max((int(r[4:]) for r in done.values()), default=0) + 1}"
        # The number of tasks is given, as Spark would merge so few rows into one task, which then writes every file.
        tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
        (lines.where(F.col("statement_month").isin(months)).repartition(tasks, "statement_month", "supplier_id")
         .write.mode("overwrite").partitionBy("statement_month", "supplier_id").parquet(f"{folder}/{run}"))
        (spark.createDataFrame([(month, run) for month in months], "month date, run string").coalesce(1)
         .write.mode("append").parquet(f"{folder}/{ISSUED}"))
        done |= dict.fromkeys(months, run)
    out = spark.createDataFrame([], STATEMENT_SCHEMA)
    for run in sorted(set(done.values())):
        out = out.unionByName(spark.read.schema(STATEMENT_SCHEMA).parquet(f"{folder}/{run}"))
    return out.select(*STATEMENT_COLUMNS)
