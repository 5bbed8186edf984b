"""Folders of delivered CSV files, read as delivered lines.

Every line keeps its 1-based line number; the file's name and modification
time (its arrival) come from the file metadata.  A folder is read in splits,
so several tasks share a large file: lines are counted per split, and the
counts of the splits before give each one its first line number.  A stream
takes small files whole and splits them into lines within its batch.
Line 1 (the header) and blank lines are dropped later, with the data-line
rules shared with the line tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstar.schemas import TEXT_FILE_SCHEMA
from tillstar.sources.line_tables import read_feed_lines, read_master_lines

DELIVERED_PATTERN = "*.csv"
NO_AGE_LIMIT = "36500d"
# The lower 33 bits of Spark's increasing ids count the rows of a task.
ROW_IN_TASK = (1 << 33) - 1


def _file_columns(files: DataFrame) -> DataFrame:
    return files.select(F.col("_metadata.file_name").alias("source_file"),
                        F.col("_metadata.file_modification_time").alias("received_at"),
                        F.col("value").alias("content"))


def stream_files(spark: SparkSession, folder: str, max_files_per_batch: int = 100,
                 pattern: str = DELIVERED_PATTERN) -> DataFrame:
    """Streaming DataFrame of newly arrived files, oldest first, bounded per batch.

    Files are taken in order of modification time; each is taken once, and the
    checkpoint of the consuming query records which.  A file is taken whatever its
    age, so the record keeps every name: move finished files away from time to time.
    """
    files = (spark.readStream.schema(TEXT_FILE_SCHEMA).format("text")
             .option("wholetext", "true")
             .option("pathGlobFilter", pattern)
             .option("maxFilesPerTrigger", max_files_per_batch)
             .option("maxFileAge", NO_AGE_LIMIT)
             .load(folder))
    return _file_columns(files)


def lines_of_files(files: DataFrame) -> DataFrame:
    """Delivered lines (source_file, line_no, received_at, line) of whole files.

    Lines end at LF or CRLF; the empty piece after a final line break is not a line.
    """
    content = F.col("content")
    # The final line break goes first, so that the text is split only once.
    final_break = F.when(content.endswith("\r\n"), 2).when(content.endswith("\n"), 1).otherwise(0)
    text = F.substring(content, F.lit(1), F.length(content) - final_break)
    # The outer form adds no filter on the number of pieces, which would split the text again.
    exploded = (files.where(content != "")
                .select("source_file", "received_at", F.posexplode_outer(F.split(text, r"\r?\n")).alias("pos", "line")))
    return exploded.select("source_file", (F.col("pos") + 1).cast("int").alias("line_no"),
                           "received_at", "line")


def read_delivered_lines(spark: SparkSession, folder: str,
                         pattern: str = DELIVERED_PATTERN) -> DataFrame:
    """Delivered lines (source_file, line_no, received_at, line) of a folder's files, split over tasks.

    A task reads the lines of a split in order, so their places in the task differ
    from their places in the split by the same number, the smallest of them.
    Both scans of the folder cut it into the same splits.
    """
    lines = (spark.read.schema(TEXT_FILE_SCHEMA).format("text").option("lineSep", "\n")
             .option("pathGlobFilter", pattern).load(folder)
             .select(F.col("_metadata.file_name").alias("source_file"),
                     F.col("_metadata.file_modification_time").alias("received_at"),
                     F.col("_metadata.file_path").alias("_path"), F.col("_metadata.file_block_start").alias("_split"),
                     F.monotonically_increasing_id().bitwiseAND(F.lit(ROW_IN_TASK)).alias("_place"),
                     F.regexp_replace("value", r"\r$", "").alias("line")))
    splits = lines.groupBy("_path", "_split").agg(F.min("_place").alias("_first"), F.count("*").alias("_lines"))
    before = Window.partitionBy("_path").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select("_path", "_split", (F.coalesce(F.sum("_lines").over(before), F.lit(0)) - F.col("_first") + 1)
                            .alias("_offset"))
    return lines.join(offsets, ["_path", "_split"]).select(
        "source_file", (F.col("_place") + F.col("_offset")).cast("int").alias("line_no"), "received_at", "line")


def read_feed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Transaction data lines of a folder as positional text fields f0..f6."""
    return read_feed_lines(read_delivered_lines(spark, folder))


def read_master_files(spark: SparkSession, folder: str) -> DataFrame:
    """Master data lines of a folder as n_fields and positional text fields f0..f6."""
    return read_master_lines(read_delivered_lines(spark, folder))
