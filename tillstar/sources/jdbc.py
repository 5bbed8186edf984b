"""Exchange of warehouse tables with an external relational database over JDBC.

The database is given by its URL and connection properties (user,
password, driver); nothing here starts or embeds one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.schemas import DIMENSIONS


def export_star(tables: dict[str, DataFrame], url: str, properties: dict[str, str],
                batch_size: int = 10_000, writers: int = 8) -> DataFrame:
    """Append the five dimensions, then the fact, to same-named database tables.

    Each table is written by at most ``writers`` parallel connections with
    batched inserts; the fact goes last so a reader never finds a fact row
    without its dimension rows.  Returns the number of rows appended per table.
    """
    spark = next(iter(tables.values())).sparkSession
    counts = []
    for name in (*DIMENSIONS, "fact_sales"):
        rows = tables[name].drop("load_id")
        options = {**properties, "batchsize": str(batch_size), "numPartitions": str(writers)}
        rows.write.jdbc(url, name, mode="append", properties=options)
        counts.append((name, rows.count()))
    return spark.createDataFrame(counts, "table_name string, n_rows bigint")


def key_bounds(spark: SparkSession, url: str, table: str, key: str,
               properties: dict[str, str]) -> tuple[int, int]:
    """Smallest and largest key of a table, computed by the database."""
    query = f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}) bounds"
    lo, hi = spark.read.jdbc(url, query, properties=properties).first()
    return int(lo), int(hi)


def read_table(spark: SparkSession, url: str, table: str, key: str,
               properties: dict[str, str], predicate: str | None = None,
               ranges: int = 8, bounds: tuple[int, int] | None = None) -> DataFrame:
    """Read ``table`` in ``ranges`` parallel key ranges, filtered by ``predicate``.

    The predicate (SQL over the table's columns) is pushed to the database,
    so only matching rows cross the connection.
    """
    lo, hi = bounds or key_bounds(spark, url, table, key, properties)
    df = spark.read.jdbc(url, table, column=key, lowerBound=lo, upperBound=hi + 1,
                         numPartitions=ranges, properties=properties)
    return df.where(F.expr(predicate)) if predicate else df
