"""The live output of the enrichment: 13-field CSV lines written to a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.functions.csv_fields import join_fields
from tillstar.functions.parsing import format_order_ts


def enriched_line(df: DataFrame):
    """The CSV line of an enriched row: seven transaction fields, then six master fields."""
    def text(c: str):
        return F.col(c).cast("string")
    return join_fields(
        text("order_id"), format_order_ts(F.col("order_ts")), text("product_id"),
        text("customer_id"), F.col("customer_name"), F.col("gender"), text("quantity"),
        F.col("product_name"), text("unit_price"),
        text("supplier_id"), F.col("supplier_name"), text("store_id"), F.col("store_name"))


def enriched_lines(enriched: DataFrame) -> DataFrame:
    """(source_file, line_no, line) for every enriched row."""
    return enriched.select("source_file", "line_no", enriched_line(enriched).alias("line"))


def write_enriched_files(enriched: DataFrame, folder: str) -> DataFrame:
    """Write enriched rows as header-less CSV text files into ``folder``.

    Returns the written lines with the transaction line each came from.
    """
    lines = enriched_lines(enriched)
    lines.select("line").write.mode("overwrite").text(folder)
    return lines
