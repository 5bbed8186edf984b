"""Key checks over a stored star: Parquet has no constraints, so they are counted."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.operators.star import FOREIGN_KEYS, PRIMARY_KEYS


def primary_key_violations(table: DataFrame, key: str) -> DataFrame:
    """Rows whose key is null or shared with another row (including a hash collision)."""
    per_key = table.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    bad = F.when(F.col(key).isNull() | (F.col("_n") > 1), F.col("_n")).otherwise(0)
    return per_key.agg(F.coalesce(F.sum(bad), F.lit(0)).cast("bigint").alias("violations"))


def foreign_key_violations(child: DataFrame, key: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """Child rows whose key is null or has no parent row."""
    parents = parent.select(F.col(parent_key).alias(key)).distinct()
    orphans = child.select(key).join(parents, key, "left_anti")
    return orphans.agg(F.count(F.lit(1)).cast("bigint").alias("violations"))


def integrity_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per constraint (six primary, seven foreign keys) with its violations."""
    parts = []
    for name, table, key in PRIMARY_KEYS:
        parts.append(primary_key_violations(tables[table], key)
                     .select(F.lit(name).alias("constraint_name"), "violations"))
    for name, child, key, parent in FOREIGN_KEYS:
        parts.append(foreign_key_violations(tables[child], key, tables[parent], key)
                     .select(F.lit(name).alias("constraint_name"), "violations"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
