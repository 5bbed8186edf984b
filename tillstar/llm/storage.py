"""Intermediate tables in the folder that the driver and all executors share."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tillstar.session import scratch_path

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_inner: ContextVar[list[DataFrame] | None] = ContextVar("inner tables", default=None)


def stage(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet below the session's checkpoint folder and read it back.

    This cuts the lineage: later steps neither repeat the work nor depend on
    executors that may be lost. The shuffle files of the write are deleted with its end,
    as only the table is read from then on.
    """
    path = scratch_path(df.sparkSession, f"stage-{uuid.uuid4().hex}")
    conf = df.sparkSession.conf
    before = conf.get(SHUFFLE_CLEANUP, "false")
    conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        conf.set(SHUFFLE_CLEANUP, before)
    staged = df.sparkSession.read.schema(df.schema).parquet(path)
    staged._staged_path = path
    _record(staged)
    return staged


def _record(staged: DataFrame) -> None:
    if (made := _inner.get()) is not None:
        made.append(staged)


def release(*staged: DataFrame) -> None:
    """Delete tables made by :func:`stage` once nothing reads them any more."""
    for df in staged:
        path = df.__dict__.pop("_staged_path", None)
        if path:
            spark: SparkSession = df.sparkSession
            target = spark._jvm.org.apache.hadoop.fs.Path(path)
            target.getFileSystem(spark._jsc.hadoopConfiguration()).delete(target, True)


def materialize(build: Callable[[], DataFrame]) -> DataFrame:
    """The staged result of ``build``; all other tables that it staged are deleted."""
    made: list[DataFrame] = []
    token = _inner.set(made)
    try:
        built = build()
        result = built if "_staged_path" in built.__dict__ else stage(built)
    finally:
        _inner.reset(token)
    release(*(df for df in made if df is not result))
    _record(result)
    return result
