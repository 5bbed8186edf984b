"""Loads that stop, repeat or meet each other, and fields at the edge of what is accepted."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.fixtures import FEED_FILES, MASTER_FILES, line_table
from tests.test_streaming import LATE_FILE, bag, batch_result, new_stream, write_files
from tillstar.functions import calendar, parsing
from tillstar.operators import master, validate
from tillstar.plans import jobs, reports, warehouse
from tillstar.schemas import FEED_HEADER
from tillstar.sources import warehouse_tables as wt
from tillstar.streaming.retry import retry_unmatched


def test_a_file_older_than_all_others_is_still_taken(spark, workdir):
    write_files(f"{workdir}/master", MASTER_FILES)
    write_files(f"{workdir}/feed", [LATE_FILE])
    new_stream(spark, workdir, sinks={"intake"}).run_available()
    write_files(f"{workdir}/feed", [("pos_old.csv", dt.datetime(2019, 1, 1), [
        FEED_HEADER, "40,01/01/19 08:00,1,100,Ada,Female,1"])])
    new_stream(spark, workdir, sinks={"intake"}).run_available()
    assert spark.read.parquet(f"{workdir}/out/intake").where("order_id = 40").count() == 1


def test_streaming_a_loaded_feed_adds_nothing(spark, workdir):
    write_files(f"{workdir}/master", MASTER_FILES)
    write_files(f"{workdir}/feed", FEED_FILES)
    loaded = bag(batch_result(spark, workdir))
    stream = new_stream(spark, workdir, sinks={"warehouse"})
    stream.warehouse = f"{workdir}/batch_wh"
    stream.run_available()
    assert bag(warehouse.sales_wide(spark, f"{workdir}/batch_wh")) == loaded


@pytest.mark.parametrize("stop_at", ["dim_store", "fact_sales", "sales_wide"])
def test_an_interrupted_append_is_completed_by_the_next(spark, workdir, monkeypatch, stop_at):
    feed, products = line_table(spark, FEED_FILES), line_table(spark, MASTER_FILES)
    write = wt.write_load

    def stopping(df, location, name, *rest, **more):
        if name == stop_at:
            raise RuntimeError("stopped")
        write(df, location, name, *rest, **more)
    monkeypatch.setattr(wt, "write_load", stopping)
    with pytest.raises(RuntimeError):
        warehouse.load_warehouse_incremental(spark, feed, products, f"{workdir}/wh")
    monkeypatch.setattr(wt, "write_load", write)
    warehouse.load_warehouse_incremental(spark, feed, products, f"{workdir}/wh")
    whole = bag(warehouse.load_warehouse_batch(spark, feed, products, f"{workdir}/whole"))
    assert bag(warehouse.sales_wide(spark, f"{workdir}/wh")) == whole
    assert bag(warehouse.flat_sales(spark, f"{workdir}/wh")) == bag(warehouse.flat_sales(spark, f"{workdir}/whole"))


def test_a_retried_order_is_in_the_star_and_its_repeat_is_dropped(spark, workdir):
    write_files(f"{workdir}/master", MASTER_FILES)
    write_files(f"{workdir}/feed", [LATE_FILE])
    new_stream(spark, workdir, sinks={"master_refresh"}).run_available()
    header, known = MASTER_FILES[0][2][0], master.current_master(
        validate.validate_master_records(line_table(spark, MASTER_FILES)))
    late = known.limit(1).withColumn("product_id", F.lit(77).cast("long"))
    retry_unmatched(spark, f"{workdir}/out", known.unionByName(late))
    assert [r["order_id"] for r in wt.read_table(spark, f"{workdir}/out/warehouse", "fact_sales").collect()].count(13) == 1
    from tillstar.streaming import results
    assert results.refresh_unmatched(spark, f"{workdir}/out").where("order_id = 13").count() == 0
    write_files(f"{workdir}/master", [("master_late.csv", dt.datetime(2020, 6, 1), [header, "77,Late,1.00,1,S,1,T"])])
    write_files(f"{workdir}/feed", [("pos_d.csv", dt.datetime(2020, 7, 1), [
        FEED_HEADER, "13,05/30/20 18:05,77,103,Di,Female,1"])])
    new_stream(spark, workdir, sinks={"master_refresh"}).run_available()
    assert results.master_refresh(spark, f"{workdir}/out").where("order_id = 13").count() == 0


def test_jobs_need_only_their_table_and_see_it_change(spark, workdir):
    feed = line_table(spark, FEED_FILES)
    feed.write.parquet(f"{workdir}/pos_feed.parquet")
    before = jobs.parse_feed_records_job(spark, workdir).count()
    feed.where("line_no <= 2").write.mode("overwrite").parquet(f"{workdir}/pos_feed.parquet")
    assert 0 < jobs.parse_feed_records_job(spark, workdir).count() < before


def test_a_very_long_quoted_name_is_rejected_and_null(spark):
    lines = line_table(spark, [("a.csv", dt.datetime(2020, 1, 1), [
        FEED_HEADER, f'5,01/05/19 10:00,1,100,"{"x" * 100_000}",Female,1', "6,01/05/19 10:00\r,1,100,Ada,Female,1"])])
    long_name, stray_return = validate.parse_feed_records(lines).orderBy("order_id").collect()
    assert (long_name["reject_reason"], long_name["customer_name"]) == ("name_too_long", None)
    assert stray_return["reject_reason"] == "bad_order_ts"


def test_times_do_not_depend_on_the_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        ts = parsing.parse_order_ts(F.col("t"))
        rows = spark.createDataFrame([("03/10/19 02:30",), ("03/10/19 03:30",)], "t string").select(
            "t", calendar.minute_key(ts).alias("key"), parsing.format_order_ts(ts).alias("text"),
            calendar.lag_minutes(F.timestamp_seconds(F.lit(1552186200)), ts).alias("lag")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert [r["key"] for r in rows] == [201903100230, 201903100330]
    assert all(r["text"] == r["t"] for r in rows) and rows[0]["lag"] - rows[1]["lag"] == 60


def test_view_reports_leave_their_view(spark, small_tables):
    for name in reports.REPORT_VIEWS:
        spark.catalog.dropTempView(name)
        assert getattr(jobs, f"{name}_job")(spark, small_tables).count() == spark.table(name).count()
