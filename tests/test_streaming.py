"""The feed stream equals the batch load, across restarts and a failed batch."""

import datetime as dt
import os
from collections import Counter

import pytest
from pyspark.errors import StreamingQueryException

from tests.compare import canonical_rows
from tests.fixtures import FEED_FILES, MASTER_FILES, line_table
from tillstar.operators import enrich, validate
from tillstar.plans import warehouse
from tillstar.schemas import FEED_HEADER
from tillstar.sources import delivered_files
from tillstar.streaming import results
from tillstar.streaming.feed_stream import FeedStream, first_valid_master, master_of_batch

# A later delivery (made up for the test) repeating order 1 with other content,
# and a new order of a product whose master row never arrives.
LATE_FILE = ("pos_c.csv", dt.datetime(2020, 6, 1, 8, 0), [
    FEED_HEADER,
    "1,01/05/19 10:00,2,100,Ada,Female,5",
    "12,05/30/20 18:00,1,103,Di,Female,2",
    "13,05/30/20 18:05,77,103,Di,Female,1",
])


def write_files(folder, files):
    os.makedirs(folder, exist_ok=True)
    for name, received_at, lines in files:
        path = os.path.join(folder, name)
        with open(path, "w", encoding="utf-8") as out:
            out.write("\n".join(lines) + "\n")
        ts = received_at.replace(tzinfo=dt.timezone.utc).timestamp()
        os.utime(path, (ts, ts))


def bag(df):
    return Counter(canonical_rows(df.collect()))


def new_stream(spark, root, stream_class=FeedStream, sinks=None):
    kwargs = {"sinks": frozenset(sinks)} if sinks else {}
    return stream_class(spark, f"{root}/feed",
                        lambda s: delivered_files.read_delivered_lines(s, f"{root}/master"),
                        output=f"{root}/out", checkpoint=f"{root}/ck", max_files_per_batch=1,
                        name="t", **kwargs)


def batch_result(spark, root):
    return warehouse.load_warehouse_from_folders(spark, f"{root}/feed", f"{root}/master",
                                                 f"{root}/batch_wh")


def test_folder_read_matches_line_table(spark, workdir):
    write_files(f"{workdir}/feed", FEED_FILES)
    from tillstar.sources.line_tables import read_feed_lines
    from_files = delivered_files.read_feed_files(spark, f"{workdir}/feed")
    from_table = read_feed_lines(line_table(spark, FEED_FILES))
    assert bag(from_files) == bag(from_table)


def test_stream_with_restart_equals_batch(spark, workdir):
    write_files(f"{workdir}/master", MASTER_FILES)
    write_files(f"{workdir}/feed", FEED_FILES)
    new_stream(spark, workdir).run_available()
    write_files(f"{workdir}/feed", [LATE_FILE])
    new_stream(spark, workdir).run_available()  # restart from the checkpoint

    expected = batch_result(spark, workdir).select(*warehouse.LOAD_RESULT_COLUMNS)
    got = results.warehouse_sales(spark, f"{workdir}/out").select(*warehouse.LOAD_RESULT_COLUMNS)
    assert bag(got) == bag(expected)
    kept = {r["order_id"]: r["batch_id"] for r in results.kept_orders(spark, f"{workdir}/out").collect()}
    assert kept[1] == 0 and kept[12] == 2  # the late repeat of order 1 was dropped
    metrics = results.load_metrics(spark, f"{workdir}/out").orderBy("batch_id").collect()
    assert [m["n_files"] for m in metrics] == [1, 1, 1]
    assert [m["n_duplicate"] for m in metrics] == [1, 0, 1]
    for m in metrics:
        assert m["n_lines"] == m["n_rejected"] + m["n_unmatched"] + m["n_duplicate"] + m["n_loaded"]


def test_a_batch_stores_neither_raw_files_nor_kept_orders_apart(spark, workdir):
    write_files(f"{workdir}/master", MASTER_FILES)
    write_files(f"{workdir}/feed", FEED_FILES)
    new_stream(spark, workdir, sinks={"kept_orders"}).run_available()
    staged = {name for slot in os.listdir(f"{workdir}/out/_staging") for name in os.listdir(f"{workdir}/out/_staging/{slot}")}
    assert staged == {"records", "master", "flagged", "new_kept_orders"}


@pytest.mark.parametrize("sinks, has_text", [({"kept_orders"}, False), ({"kept_orders", "feed_rejects"}, True)])
def test_a_batch_stores_the_text_of_lines_only_for_rejects(spark, workdir, sinks, has_text):
    write_files(f"{workdir}/master", MASTER_FILES)
    write_files(f"{workdir}/feed", FEED_FILES)
    new_stream(spark, workdir, sinks=sinks).run_available()
    assert ("line" in spark.read.parquet(f"{workdir}/out/_staging/slot=0/records").columns) == has_text


@pytest.mark.parametrize("sink", ["intake", "feed_rejects", "late_monitor"])
def test_a_sink_of_records_alone_stages_nothing(spark, workdir, sink):
    write_files(f"{workdir}/feed", FEED_FILES)
    new_stream(spark, workdir, sinks={sink}).run_available()
    assert os.listdir(f"{workdir}/out") == [sink]


def test_a_batch_broadcasts_its_product_ids_and_not_the_master(spark):
    valid = validate.valid_transactions(validate.parse_feed_records(line_table(spark, FEED_FILES)))
    first = first_valid_master(validate.validate_master_records(line_table(spark, MASTER_FILES)))
    flagged = enrich.with_match_flag(valid, master_of_batch(first, valid))
    assert bag(flagged) == bag(enrich.with_match_flag(valid, first))
    flagged.collect()
    plan = flagged._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert "SortMergeJoin" in plan and "LeftOuter" in plan
    assert not any("BroadcastHashJoin" in line and "LeftOuter" in line for line in plan.splitlines())


class FailingOnce(FeedStream):
    """Fails batch 1 once, after its dimensions were written and before its fact."""

    failed = False

    def process_batch(self, files, batch_id):
        if batch_id == 1 and not FailingOnce.failed:
            import tillstar.streaming.feed_stream as fs
            original = fs.write_star

            def dims_only(keyed, wh, load_id):
                from tillstar.operators.star import star_tables
                from tillstar.sources import warehouse_tables as wt
                for name, rows in star_tables(keyed).items():
                    if name != "fact_sales":
                        wt.write_load(rows, wh, name, load_id)
                FailingOnce.failed = True
                raise RuntimeError("stopped between dimension and fact writes")
            fs.write_star = dims_only
            try:
                return super().process_batch(files, batch_id)
            finally:
                fs.write_star = original
        return super().process_batch(files, batch_id)


def test_failure_between_dimension_and_fact_writes(spark, workdir):
    write_files(f"{workdir}/master", MASTER_FILES)
    write_files(f"{workdir}/feed", FEED_FILES + [LATE_FILE])
    with pytest.raises(StreamingQueryException):
        new_stream(spark, workdir, FailingOnce).run_available()
    new_stream(spark, workdir).run_available()
    expected = batch_result(spark, workdir).select(*warehouse.LOAD_RESULT_COLUMNS)
    got = results.warehouse_sales(spark, f"{workdir}/out").select(*warehouse.LOAD_RESULT_COLUMNS)
    assert bag(got) == bag(expected)
    from tillstar.sources import warehouse_tables as wt
    dims = wt.read_table(spark, f"{workdir}/out/warehouse", "dim_customer")
    assert dims.count() == dims.select("customer_key").distinct().count()
