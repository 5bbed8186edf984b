"""Parquet storage of the warehouse tables under one warehouse folder.

Layout: ``<warehouse>/<table>/load_id=<id>/[year=<y>/]part-*.parquet``.
Every attempt at a load writes star folders of its own, named after the load
with a suffix that readers don't see.

Readers see the star through the log of loads. An attempt counts once its last
table is written and one more file in the log says so; the same file retires
earlier attempts and the loads that it replaces. So however many tables a reload, a compaction or
a correction rewrites, the whole star changes in one step or not at all.

Rejected and unmatched lines and the names of withdrawn files lie in attempts of their own,
which the same log names, so that a correction can replace them without the star.
"""

from __future__ import annotations

import re
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.schemas import SIDE_SCHEMAS, STAR_PARTITIONS, STAR_SCHEMAS

# Attempts at star tables end in .a and eight digits, those at side tables in .s and eight digits.
ATTEMPT_SUFFIX = r"\.[as][0-9a-f]{8}$"
SIDE_SUFFIX = r"\.s[0-9a-f]{8}$"
LOAD_LOG = "_finished_loads"
LOAD_LOG_SCHEMA = "load_id string, is_retired boolean"
# Folders that this process wrote; only these are ever deleted.
_written: set[str] = set()
ALL_SCHEMAS = {**STAR_SCHEMAS, **SIDE_SCHEMAS}
# Tables whose rows count once their load has finished.
LOGGED_TABLES = (*STAR_SCHEMAS, "sales_wide", "order_ids")
SIDE_TABLES = ("feed_rejects", "master_rejects", "unmatched_transactions", "withdrawn_files")


def table_location(warehouse: str, name: str) -> str:
    return f"{warehouse.rstrip('/')}/{name}"


def column_names(name: str) -> list[str]:
    """Column names of a stored table, in declared order."""
    return re.findall(r"(?:^|,)\s*(\w+)\s", ALL_SCHEMAS[name])


def partitions_of(name: str) -> list[str]:
    if name in ("sales_wide", "order_ids"):
        return ["load_id", "year" if name == "sales_wide" else "id_range"]
    return STAR_PARTITIONS.get(name, ["load_id"])


def read_stored(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    """The Parquet table at ``path``, or None if nothing was written there yet.

    Any other failure is raised: a history that cannot be read is not an empty one.
    """
    reader = spark.read.schema(schema) if schema else spark.read
    try:
        return reader.parquet(path)
    except AnalysisException as error:
        # The second one means a folder without any data file: its first write never finished.
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


def open_log(spark: SparkSession, warehouse: str) -> None:
    """Start an empty log of loads if the warehouse has none."""
    location = table_location(warehouse, LOAD_LOG)
    if read_stored(spark, location, LOAD_LOG_SCHEMA) is None:
        spark.createDataFrame([], LOAD_LOG_SCHEMA).write.mode("append").parquet(location)


def finish_load(spark: SparkSession, warehouse: str, attempts: list[str], retired: list[str] | None = None) -> None:
    """Record that the last table of the attempts was written and which attempts they replace.

    All of it is one file, which appears in one step.
    """
    entries = [*((attempt, False) for attempt in attempts), *((other, True) for other in retired or [])]
    (spark.createDataFrame(entries, LOAD_LOG_SCHEMA).coalesce(1)
     .write.mode("append").parquet(table_location(warehouse, LOAD_LOG)))


def _log(spark: SparkSession, warehouse: str) -> dict[str, bool] | None:
    """Whether each finished load was retired since; None without a log."""
    log = read_stored(spark, table_location(warehouse, LOAD_LOG), LOAD_LOG_SCHEMA)
    if log is None:
        return None
    retired = F.max(F.coalesce("is_retired", F.lit(False)))
    return {r["load_id"]: r["is_retired"] for r in log.groupBy("load_id").agg(retired.alias("is_retired")).collect()}


def live_attempts(spark: SparkSession, warehouse: str) -> list[str]:
    """Folder names of the loads that make up the star: one short line per load, fewer after a compaction."""
    return sorted(attempt for attempt, retired in (_log(spark, warehouse) or {}).items() if not retired)


def new_attempt(load_id: str, kind: str = "a") -> str:
    return f"{load_id}.{kind}{uuid.uuid4().hex[:8]}"


def star_attempts(attempts: list[str]) -> list[str]:
    return [attempt for attempt in attempts if not re.search(SIDE_SUFFIX, attempt)]


def unnumbered_side(load_id: str) -> str:
    """Log entry that retires a load's side rows of the time when they lay in no attempt."""
    return f"{load_id}.s"


def load_of(attempt: str) -> str:
    """The load that an attempt belongs to."""
    return re.sub(ATTEMPT_SUFFIX, "", attempt)


def read_table(spark: SparkSession, warehouse: str, name: str) -> DataFrame:
    """A stored table with its declared schema; empty when nothing is stored yet.

    Of the star and its flat copy only live loads are read, so a load that
    was interrupted between two tables shows in none of them.
    """
    schema = ALL_SCHEMAS[name]
    table = read_stored(spark, table_location(warehouse, name), schema)
    if table is None:
        return spark.createDataFrame([], schema)
    log = _log(spark, warehouse)
    if name in SIDE_TABLES:
        return _live_side_rows(table, log or {}).withColumn("load_id", F.regexp_replace("load_id", ATTEMPT_SUFFIX, ""))
    if log is None and table.take(1):
        raise ValueError(f"{warehouse} has rows but no log of loads; load it again or record its loads with finish_load")
    live = table.where(F.col("load_id").isin([attempt for attempt, retired in (log or {}).items() if not retired]))
    return live.withColumn("load_id", F.regexp_replace("load_id", ATTEMPT_SUFFIX, ""))


def _live_side_rows(table: DataFrame, log: dict[str, bool]) -> DataFrame:
    live = [attempt for attempt, retired in log.items() if not retired]
    unnumbered = ~F.col("load_id").rlike(ATTEMPT_SUFFIX) & ~F.concat("load_id", F.lit(unnumbered_side(""))).isin(list(log))
    return table.where(F.col("load_id").isin(live) | unnumbered)


def rewrite_side_tables(spark: SparkSession, warehouse: str, changed: dict[str, DataFrame]) -> tuple[list[str], list[str]]:
    """Write the side tables anew, those in ``changed`` with its rows, each row under its ``load_id``.

    Returns the new attempts and those they replace, for :func:`finish_load`; until then
    readers see the old rows.
    """
    suffix, log = new_attempt("", "s"), _log(spark, warehouse) or {}
    written, replaced = set(), {attempt for attempt, retired in log.items() if not retired and re.search(SIDE_SUFFIX, attempt)}
    for name in SIDE_TABLES:
        location, schema = table_location(warehouse, name), ALL_SCHEMAS[name]
        stored = read_stored(spark, location, schema)
        if stored is not None:
            loads = [r[0] for r in _live_side_rows(stored, log).select("load_id").distinct().collect()]
            replaced.update(load if re.search(SIDE_SUFFIX, load) else unnumbered_side(load) for load in loads)
        rows = changed.get(name, read_table(spark, warehouse, name)).select(*column_names(name))
        (rows.withColumn("load_id", F.concat("load_id", F.lit(suffix)))
         .write.mode("append").partitionBy("load_id").parquet(location))
        new = read_stored(spark, location, schema)
        if new is not None:
            loads = [r[0] for r in new.where(F.col("load_id").endswith(suffix)).select("load_id").distinct().collect()]
            written.update(loads)
            _written.update(f"{location}/load_id={load}" for load in loads)
    return sorted(written), sorted(replaced)


def skip_withdrawn(spark: SparkSession, warehouse: str, rows: DataFrame) -> DataFrame:
    """The rows whose ``source_file`` was not withdrawn from the warehouse."""
    if read_stored(spark, table_location(warehouse, "withdrawn_files"), ALL_SCHEMAS["withdrawn_files"]) is None:
        return rows
    return rows.join(read_table(spark, warehouse, "withdrawn_files").select("source_file"), "source_file", "left_anti")


def delete_retired(spark: SparkSession, warehouse: str) -> list[str]:
    """Delete the star folders of retired loads that this process wrote; returns those left to delete by hand.

    Queries that were planned before the loads were retired can't be run any more.
    """
    left = []
    hadoop = spark._jvm.org.apache.hadoop.fs
    for attempt in [attempt for attempt, retired in (_log(spark, warehouse) or {}).items() if retired]:
        for name in (*LOGGED_TABLES, *SIDE_TABLES):
            folder = f"{table_location(warehouse, name)}/load_id={attempt}"
            path = hadoop.Path(folder)
            files = path.getFileSystem(spark._jsc.hadoopConfiguration())
            if folder in _written:
                files.delete(path, True)
                _written.discard(folder)
            elif files.exists(path):
                left.append(folder)
    return left


def write_load(df: DataFrame, warehouse: str, name: str, load_id: str) -> None:
    """Write ``df`` as load ``load_id`` of table ``name``.

    The load's own ``load_id=<id>`` folder is overwritten as a whole, also
    when ``df`` is empty, so a retried load never keeps rows of an earlier
    attempt, and other loads are untouched.
    """
    folder = f"{table_location(warehouse, name)}/load_id={load_id}"
    inner = [p for p in partitions_of(name) if p != "load_id"]
    out = df.select(*[c for c in column_names(name) if c != "load_id"])
    (out.write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy(*inner).parquet(folder))
    _written.add(folder)


def write_staging(df: DataFrame, warehouse: str, name: str, load_id: str) -> DataFrame:
    """Materialize an intermediate result of a load and read it back.

    Cuts the lineage so later steps neither recompute nor depend on lost
    executors; the staged copy of a load is replaced when the load reruns.
    """
    path = f"{warehouse.rstrip('/')}/_staging/{load_id}/{name}"
    df.write.mode("overwrite").parquet(path)
    _written.add(path)
    return df.sparkSession.read.parquet(path)


def delete_staging(spark: SparkSession, warehouse: str) -> list[str]:
    """Delete the intermediate results that this process wrote; returns those left to delete by hand.

    Results of earlier loads that were not read yet, and ``reconcile_load``, need them.
    """
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{warehouse.rstrip('/')}/_staging/*/*")
    files = pattern.getFileSystem(spark._jsc.hadoopConfiguration())
    own = {folder for folder in _written if folder.startswith(f"{warehouse.rstrip('/')}/_staging/")}
    for folder in own:
        files.delete(spark._jvm.org.apache.hadoop.fs.Path(folder), True)
    _written.difference_update(own)
    return [str(status.getPath()) for status in files.globStatus(pattern) or []]
