"""Spark session settings the warehouse jobs rely on."""

from __future__ import annotations

import os
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings every tillstar job expects.  Adaptive execution re-plans joins and
# shuffle partition counts from runtime sizes: a join side becomes a broadcast
# only once its measured size is under the adaptive threshold, and skewed
# join partitions (a hot product or the walk-in customer) are split.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64MB",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def build_session(app_name: str = "tillstar", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session configured for the warehouse jobs."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


@contextmanager
def few_listing_tasks(spark: SparkSession) -> Iterator[None]:
    """Folders and files are looked up by one task per core meanwhile, instead of by one task each.

    A stream looks up the files of every batch, so tasks of a single file would take longer than the batch.
    """
    before = spark.conf.get(LISTING_TASKS)
    spark.conf.set(LISTING_TASKS, str(spark.sparkContext.defaultParallelism))
    try:
        yield
    finally:
        spark.conf.set(LISTING_TASKS, before)


def scratch_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and intermediate tables.

    On a cluster this is the folder named by ``spark.checkpoint.dir`` (or the
    context's checkpoint directory).  Only when the session names none, as in
    a local test session, a fresh local folder is created and registered.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = tempfile.mkdtemp(prefix="tillstar-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, *parts: str) -> str:
    """A path below :func:`scratch_root`."""
    return "/".join([scratch_root(spark), *parts])


def new_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """A fresh, unused folder below the scratch root (local roots only create it)."""
    root = scratch_root(spark)
    if "://" in root and not root.startswith("file:"):
        import uuid
        return f"{root}/{prefix}-{uuid.uuid4().hex}"
    local = root[len("file:"):] if root.startswith("file:") else root
    os.makedirs(local, exist_ok=True)
    return tempfile.mkdtemp(prefix=prefix + "-", dir=local)
