"""Order ids are looked up in the ranges that a load touches."""

import datetime as dt

from pyspark.sql import functions as F

from tests.fixtures import MASTER_FILES, line_table
from tests.test_streaming import new_stream, write_files
from tillstar.plans import warehouse
from tillstar.schemas import FEED_HEADER
from tillstar.sources import order_registry
from tillstar.sources import warehouse_tables as wt


def feed_file(day, ids):
    return (f"pos_{day:02}.csv", dt.datetime(2020, 1, day), [FEED_HEADER, *(f"{i},01/01/20 08:00,1,100,Ada,Female,1" for i in ids)])


def test_a_load_reads_only_its_ranges(spark, workdir, monkeypatch):
    monkeypatch.setattr(order_registry, "RANGE_BITS", 4)
    products = line_table(spark, MASTER_FILES)
    warehouse.load_warehouse_incremental(spark, line_table(spark, [feed_file(1, range(-20, 100))]), products, workdir)
    late = spark.createDataFrame([(3,), (98,), (200,)], "order_id long")
    held = order_registry.held_orders(spark, workdir, late)
    assert sorted(r[0] for r in held.collect()) == [*range(16), *range(96, 100)]
    plan = held._jdf.queryExecution().toString()
    assert "PartitionFilters" in plan and "id_range" in plan.split("PartitionFilters", 1)[1]
    assert held.select(F.input_file_name()).distinct().count() == 2
    added = warehouse.load_warehouse_incremental(spark, line_table(spark, [feed_file(2, [3, 98, 200])]), products, workdir)
    assert [r["order_id"] for r in added.collect()] == [200]


def test_a_stream_finds_ids_of_any_age(spark, workdir, monkeypatch):
    monkeypatch.setattr(order_registry, "RANGE_BITS", 4)
    write_files(f"{workdir}/master", MASTER_FILES)
    for day, ids in [(1, range(40)), (2, [39, 40, 41]), (3, [0, 41, 500])]:
        write_files(f"{workdir}/feed", [feed_file(day, ids)])
        new_stream(spark, workdir, sinks={"kept_orders", "warehouse"}).run_available()
    stored = wt.read_table(spark, f"{workdir}/out/warehouse", "fact_sales")
    kept = spark.read.parquet(f"{workdir}/out/kept_orders")
    assert sorted(r["order_id"] for r in stored.collect()) == sorted(r["order_id"] for r in kept.collect()) == [*range(42), 500]
