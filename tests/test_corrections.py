"""Corrections of a stored warehouse against loads that never had the fault."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tests.fixtures import FEED_FILES, MASTER_FILES, line_table
from tests.test_streaming import bag
from tillstar.functions.parsing import parse_any_order_ts
from tillstar.plans import warehouse
from tillstar.schemas import FEED_HEADER
from tillstar.sources import warehouse_tables as wt

# Made up: order times in other forms, a long gender and faults that stay.
FAULTY = ("pos_c.csv", dt.datetime(2020, 2, 1, 8, 0), [
    FEED_HEADER,
    "20,2019-05-04 10:00,1,100,Ada,Female,2",
    "20,5/4/19 10:00,2,100,Ada,Female,2",
    "21,5/4/19 9:05,2,103," + "x" * 300 + ",not specified,1",
    "1,2019-05-04 10:00,1,100,Ada,Female,7",
    "22,2019-02-30 10:00,1,100,Ada,Female,2",
    "23,5/4/19 10:00,99,104,Di,Female,2",
    "24,05/04/19 10:00,3,102,Cy,not specified,two",
])


@pytest.fixture()
def loaded(spark, workdir):
    """A warehouse loaded with three files; returns its folder, feed and master lines."""
    feed, products = line_table(spark, [*FEED_FILES, FAULTY]), line_table(spark, MASTER_FILES)
    warehouse.load_warehouse_batch(spark, feed, products, f"{workdir}/wh")
    return f"{workdir}/wh", feed, products


def content(spark, location):
    """All rows of the star, its flat copy and the side tables, whichever load wrote them."""
    return {name: bag(wt.read_table(spark, location, name).drop("load_id"))
            for name in (*wt.LOGGED_TABLES, *wt.SIDE_TABLES) if name != "withdrawn_files"}


def stopped(monkeypatch, correct):
    with monkeypatch.context() as patch:
        patch.setattr(wt, "finish_load", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            correct()


def test_order_times_in_other_forms(spark):
    texts = {"5/4/19 9:05": dt.datetime(2019, 5, 4, 9, 5), "05/04/19 09:05": dt.datetime(2019, 5, 4, 9, 5),
             "1998-12-31 23:59": dt.datetime(1998, 12, 31, 23, 59), "2019-02-30 10:00": None, "5/4/19 24:00": None,
             "5/4/2019 10:00": None, "2019-5-4 10:00": None, "5/4/19 9:5": None, "": None, None: None}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", parse_any_order_ts(F.col("t")).alias("ts"))
    assert {r["t"]: r["ts"] for r in rows.collect()} == texts
