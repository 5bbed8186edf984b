"""Result comparison between Spark DataFrames and DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = ("pos_feed", "product_master", "loaded_orders", "store_uploads")


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def canonical(value):
    """A hashable, type-neutral form of one result value."""
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return float(f"{value:.9g}")
    if isinstance(value, Decimal):
        # Exact decimals of either engine compare as numbers, whatever their scale.
        return float(f"{float(value):.15g}")
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, list):
        return tuple(map(canonical, value))
    if isinstance(value, int):
        return float(value) if abs(value) < 2**53 else value
    return value


def canonical_rows(rows) -> list[tuple]:
    return [tuple(canonical(v) for v in row) for row in rows]


def duckdb_rows(sql: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def assert_same_rows(spark_df, sql: str, tables_dir: str, ordered: bool = False) -> int:
    """Spark result equals the reference SQL result (as multisets, or in order)."""
    cols, expected = duckdb_rows(sql, tables_dir)
    assert spark_df.columns == cols, (spark_df.columns, cols)
    got = canonical_rows(spark_df.collect())
    want = canonical_rows(expected)
    if ordered:
        assert got == want
    else:
        gc, wc = Counter(got), Counter(want)
        missing = list((wc - gc).elements())[:5]
        extra = list((gc - wc).elements())[:5]
        assert not missing and not extra, f"missing {missing} extra {extra}"
    return len(got)
