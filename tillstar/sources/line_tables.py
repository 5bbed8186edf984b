"""Delivered files stored line by line in Parquet tables.

``pos_feed`` and ``product_master`` hold every delivered CSV file as one row
per line (file name, line number, arrival time, raw text).  ``loaded_orders``
lists order ids an earlier load already wrote.  Only the columns a job uses
are read, so Parquet column pruning and filter push-down apply.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pyspark.sql import functions as F

from tillstar.functions.csv_fields import field, is_blank, split_fields


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def pos_feed(spark: SparkSession, tables_dir: str, partitions: int | None = None) -> DataFrame:
    """Delivered transaction lines.

    Parsing them is CPU-bound: ``partitions`` deals a table that lies in few
    Parquet row groups out to more tasks.
    """
    lines = read_table(spark, tables_dir, "pos_feed")
    return lines.repartition(partitions) if partitions else lines


def product_master(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "product_master")


def loaded_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "loaded_orders")


def data_lines(lines: DataFrame) -> DataFrame:
    """Data lines of delivered files: not the header line 1, not blank."""
    return lines.where((F.col("line_no") > 1) & ~is_blank(F.col("line")))


def split_lines(lines: DataFrame, with_count: bool = False) -> DataFrame:
    """Positional text fields f0..f6 of each data line, RFC 4180 quoting honoured.

    A missing field is null and an empty field the empty string; fields after
    the seventh are dropped (``n_fields`` still counts them when requested).
    The raw ``line`` is kept for quarantine tables.
    """
    fields = split_fields(F.col("line"))
    data = data_lines(lines).select("source_file", "line_no", "received_at", "line",
                                            fields.alias("_fields"))
    cols = [F.col("source_file"), F.col("line_no"), F.col("received_at"), F.col("line")]
    if with_count:
        cols.append(F.size("_fields").cast("int").alias("n_fields"))
    cols += [field(F.col("_fields"), i).alias(f"f{i}") for i in range(7)]
    return data.select(*cols)


def read_feed_lines(lines: DataFrame) -> DataFrame:
    """Transaction data lines as positional text fields f0..f6."""
    return split_lines(lines).drop("line")


def read_master_lines(lines: DataFrame) -> DataFrame:
    """Master data lines as n_fields and f0..f6."""
    return split_lines(lines, with_count=True).drop("line")
