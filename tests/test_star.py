"""The stored star: keys, joins back to the sales, audits, reruns and incremental loads."""

import pytest
from pyspark.sql import functions as F

from tests.compare import canonical_rows
from tillstar.operators import audit
from tillstar.operators.star import DIMENSION_COLUMNS
from tillstar.plans import jobs, warehouse
from tillstar.sources import line_tables as lt
from tillstar.sources import versioned_tables
from tillstar.sources import warehouse_tables as wt


def as_bag(df):
    from collections import Counter
    return Counter(canonical_rows(df.collect()))


def test_keys_identify_tuples(spark, small_tables):
    tables = jobs.star(spark, small_tables)
    for name, cols in DIMENSION_COLUMNS.items():
        t = tables[name]
        assert t.where(F.col(cols[0]).isNull()).count() == 0
        assert t.select(cols[0]).distinct().count() == t.count() == t.select(*cols[1:]).distinct().count()


def test_star_joins_back_to_sales(spark, small_tables):
    wide = jobs.sales_wide(spark, small_tables)
    sales = jobs.sales(spark, small_tables).select(*wide.columns)
    assert as_bag(wide) == as_bag(sales)


def test_audit_counts_planted_faults(spark, small_tables):
    tables = dict(jobs.star(spark, small_tables))
    assert {r["violations"] for r in audit.integrity_audit(tables).collect()} == {0}
    cust = tables["dim_customer"]
    # A second customer row that reuses an existing key (as a hash collision would).
    collided = cust.limit(1).withColumn("customer_name", F.lit("Someone Else"))
    tables["dim_customer"] = cust.unionByName(collided)
    fact = tables["fact_sales"]
    tables["fact_sales"] = fact.unionByName(
        fact.limit(1).withColumn("order_id", F.lit(-1).cast("bigint"))
        .withColumn("store_key", F.lit(12345).cast("bigint")))
    got = {r["constraint_name"]: r["violations"] for r in audit.integrity_audit(tables).collect()}
    assert got["pk_dim_customer"] == 2
    assert got["fk_fact_store"] == 1
    assert sum(got.values()) == 3


def test_rerun_leaves_identical_tables(spark, small_tables, workdir):
    feed, mast = lt.pos_feed(spark, small_tables), lt.product_master(spark, small_tables)
    warehouse.load_warehouse_batch(spark, feed, mast, workdir)
    first = {n: as_bag(wt.read_table(spark, workdir, n)) for n in warehouse.STAR_SCHEMAS}
    warehouse.load_warehouse_batch(spark, feed, mast, workdir)
    second = {n: as_bag(wt.read_table(spark, workdir, n)) for n in warehouse.STAR_SCHEMAS}
    assert first == second


def test_incremental_halves_equal_one_load(spark, small_tables, workdir):
    feed, mast = lt.pos_feed(spark, small_tables), lt.product_master(spark, small_tables)
    files = feed.select("source_file", "received_at").distinct()
    ordered = [r["source_file"] for r in files.orderBy("received_at", "source_file").collect()]
    early = spark.createDataFrame([(f,) for f in ordered[: len(ordered) * 2 // 3]], "source_file string")
    late = spark.createDataFrame([(f,) for f in ordered[len(ordered) // 3:]], "source_file string")
    half1 = feed.join(early, "source_file", "left_semi")
    half2 = feed.join(late, "source_file", "left_semi")
    split_wh, one_wh = f"{workdir}/split", f"{workdir}/one"
    warehouse.create_warehouse(spark, split_wh)
    warehouse.create_warehouse(spark, one_wh)
    warehouse.load_warehouse_incremental(spark, half1, mast, split_wh, load_id="h1")
    warehouse.load_warehouse_incremental(spark, half2, mast, split_wh, load_id="h2")
    added_again = warehouse.load_warehouse_incremental(spark, feed, mast, split_wh, load_id="h3")
    assert added_again.count() == 0
    warehouse.load_warehouse_incremental(spark, feed, mast, one_wh, load_id="all")
    cols = ["order_id", "order_ts", "customer_id", "product_id", "quantity", "unit_price", "revenue"]
    assert as_bag(warehouse.sales_wide(spark, split_wh).select(*cols)) == \
        as_bag(warehouse.sales_wide(spark, one_wh).select(*cols))
    assert as_bag(warehouse.sales_wide(spark, one_wh).select(*cols)) == \
        as_bag(jobs.sales(spark, small_tables).select(*cols))
    for name, key_cols in DIMENSION_COLUMNS.items():
        t = wt.read_table(spark, split_wh, name)
        assert t.count() == t.select(*key_cols).distinct().count()


def test_retried_incremental_load_replaces_its_own_rows(spark, small_tables, workdir):
    feed, mast = lt.pos_feed(spark, small_tables), lt.product_master(spark, small_tables)
    warehouse.create_warehouse(spark, workdir)
    first = warehouse.load_warehouse_incremental(spark, feed, mast, workdir, load_id="L1").count()
    again = warehouse.load_warehouse_incremental(spark, feed, mast, workdir, load_id="L1").count()
    assert first == again
    assert wt.read_table(spark, workdir, "fact_sales").count() == first


def test_a_column_is_dropped_in_one_step(spark, workdir, monkeypatch):
    # A product table carrying a price column, made up for the test.
    rows = [(1, "Drone", 100.0, "a"), (2, "Cable", 2.5, "b")]
    location = f"{workdir}/product"
    table = spark.createDataFrame(rows, "product_id bigint, product_name string, price double, part string")
    versioned_tables.write_version(table, location)
    with monkeypatch.context() as stopped:
        stopped.setattr(versioned_tables, "_publish", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            versioned_tables.drop_column(spark, location, "price")
    assert as_bag(versioned_tables.read_current(spark, location)) == as_bag(table)
    for _ in range(2):
        out = versioned_tables.drop_column(spark, location, "price")
        assert out.columns == ["product_id", "product_name", "part"]
        assert as_bag(out) == as_bag(table.drop("price"))
