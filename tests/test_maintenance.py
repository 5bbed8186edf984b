"""Compaction, stored views, takeover of an original warehouse and full loads beside others."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.fixtures import FEED_FILES, MASTER_FILES, line_table
from tests.test_streaming import LATE_FILE, bag
from tillstar.operators import audit
from tillstar.plans import  reports, stored_views, warehouse
from tillstar.sources import warehouse_tables as wt


@pytest.fixture()
def loaded(spark, workdir):
    """A warehouse that several loads filled, file by file; returns its folder, feed and master lines."""
    feed, products = line_table(spark, FEED_FILES + [LATE_FILE]), line_table(spark, MASTER_FILES)
    for name, *_ in FEED_FILES:
        warehouse.load_warehouse_incremental(spark, feed.where(F.col("source_file") == name), products, f"{workdir}/wh")
    return f"{workdir}/wh", feed, products


def violations(spark, location):
    return audit.integrity_audit(warehouse.read_star(spark, location)).agg(F.sum("violations")).first()[0]


def test_a_full_load_keeps_what_others_added(spark, loaded):
    location, feed, products = loaded
    early = feed.where(F.col("source_file") == FEED_FILES[0][0])
    before = bag(warehouse.sales_wide(spark, location))
    warehouse.load_warehouse_batch(spark, early, products, location)
    assert bag(warehouse.sales_wide(spark, location)) == before
    for part in (feed, early):
        warehouse.load_warehouse_batch(spark, part, products, location)
        assert violations(spark, location) == 0
    assert bag(warehouse.sales_wide(spark, location)) == before


def test_dimension_rows_of_a_replaced_load_stay_while_others_use_them(spark, workdir):
    feed, products = line_table(spark, FEED_FILES), line_table(spark, MASTER_FILES)
    first = feed.where(F.col("source_file") == FEED_FILES[0][0])
    warehouse.load_warehouse_batch(spark, first, products, workdir)
    warehouse.load_warehouse_incremental(spark, feed, products, workdir)
    held = wt.read_table(spark, workdir, "fact_sales").where(F.col("load_id") != warehouse.BATCH_LOAD_ID).count()
    assert held > 0
    warehouse.load_warehouse_batch(spark, feed.limit(0), products, workdir)
    assert warehouse.sales_wide(spark, workdir).count() == held and violations(spark, workdir) == 0


def test_rows_without_a_log_of_loads_are_an_error(spark, loaded, workdir):
    location, *_ = loaded
    table = wt.read_table(spark, location, "fact_sales")
    table.write.partitionBy("load_id", "year").parquet(f"{workdir}/old/fact_sales")
    with pytest.raises(ValueError, match="no log of loads"):
        wt.read_table(spark, f"{workdir}/old", "fact_sales")


def test_stored_views_show_new_sales_in_other_sessions(spark, loaded):
    location, feed, products = loaded
    stored_views.store_views(spark, location)
    reader = spark.newSession()
    assert stored_views.register_views(reader, location) == sorted(stored_views.REPORT_VIEWS)
    for _ in range(2):
        for name in stored_views.REPORT_VIEWS:
            report = getattr(reports, name)(warehouse.flat_sales(spark, location))
            assert reader.table(name).columns == report.columns
            assert bag(reader.table(name)) == bag(report)
        warehouse.load_warehouse_incremental(spark, feed, products, location)
        stored_views.store_views(spark, location)
    stored_views.drop_views(reader, location, "store_product_units", "no_such_view")
    assert not reader.catalog.tableExists("store_product_units")
    assert "store_product_units" not in stored_views.register_views(spark.newSession(), location)
    assert warehouse.flat_sales(spark, location).count() > 0
