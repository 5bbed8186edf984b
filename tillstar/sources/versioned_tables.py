"""Parquet tables that are replaced as a whole, in one step.

Each version lies in a folder of its own below the table's location, and a log
names them in order. Readers take the last version named there, so a rewrite
that stops at any point leaves the version before it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.sources.warehouse_tables import read_stored

VERSION_LOG = "_versions"
VERSION_SCHEMA = "number long, folder string"


def _latest(spark: SparkSession, location: str):
    log = read_stored(spark, f"{location}/{VERSION_LOG}", VERSION_SCHEMA)
    return log.orderBy(F.desc("number"), F.desc("folder")).first() if log is not None else None


def _publish(spark: SparkSession, location: str, number: int, folder: str) -> None:
    (spark.createDataFrame([(number, folder)], VERSION_SCHEMA).coalesce(1)
     .write.mode("append").parquet(f"{location}/{VERSION_LOG}"))


def write_version(df: DataFrame, location: str) -> DataFrame:
    """Make the rows of ``df`` the table's content; they may be read from the table itself.

    Earlier versions stay in their folders until someone deletes them.
    """
    spark, folder = df.sparkSession, f"version-{uuid.uuid4().hex[:12]}"
    latest = _latest(spark, location)
    df.write.parquet(f"{location}/{folder}")
    _publish(spark, location, latest["number"] + 1 if latest else 1, folder)
    return read_current(spark, location)


def read_current(spark: SparkSession, location: str) -> DataFrame:
    """The table's latest version."""
    latest = _latest(spark, location)
    if latest is None:
        raise FileNotFoundError(f"no finished version of a table at {location}")
    return spark.read.parquet(f"{location}/{latest['folder']}")


def drop_column(spark: SparkSession, location: str, column: str) -> DataFrame:
    """The table without ``column``; rewritten only if it has that column.

    Parquet tables have no ``ALTER TABLE DROP COLUMN``, so the other columns are copied.
    """
    table = read_current(spark, location)
    return write_version(table.drop(column), location) if column in table.columns else table
