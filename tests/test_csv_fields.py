"""Field splitting, quoting and strict parsing of delivered text."""

import datetime as dt
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tillstar.functions.csv_fields import join_fields, split_fields
from tillstar.functions.parsing import parse_long, parse_order_ts, parse_price


def split(spark, lines):
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    return [r[0] for r in df.select(split_fields(F.col("line"))).collect()]


def test_empty_and_missing_fields(spark):
    assert split(spark, ["a,,b", ",a", "a,", ",", "x"]) == [
        ["a", "", "b"], ["", "a"], ["a", ""], ["", ""], ["x"]]


def test_quoted_fields(spark):
    got = split(spark, ['"Monitor, 27in",1', '"24"" screen",2', '1,"",3', '"a,b"x,c'])
    assert got == [["Monitor, 27in", "1"], ['24" screen', "2"], ["1", "", "3"],
                   ['"a', 'b"x', "c"]]


@settings(max_examples=30, deadline=None)
@given(st.lists(st.text(alphabet=st.characters(blacklist_characters="\r\n",
                                                blacklist_categories=("Cs",)), max_size=8),
                min_size=1, max_size=6))
def test_join_then_split_round_trips(spark, values):
    df = spark.createDataFrame([tuple(values)], ",".join(f"c{i} string" for i in range(len(values))))
    line = df.select(join_fields(*[F.col(c) for c in df.columns]).alias("line"))
    assert line.select(split_fields(F.col("line"))).first()[0] == values


def test_strict_timestamps(spark):
    df = spark.createDataFrame([(x,) for x in ["03/10/19 02:30", "02/30/19 12:00", "13/01/19 10:00",
                                               "01/01/19 24:00", "1/5/19 10:00", "2019-01-05 10:00",
                                               "12/31/99 23:59"]], "s string")
    got = [r[0] for r in df.select(parse_order_ts(F.col("s"))).collect()]
    assert got == [dt.datetime(2019, 3, 10, 2, 30), None, None, None, None, None,
                   dt.datetime(2099, 12, 31, 23, 59)]


def test_timestamp_independent_of_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("03/10/19 02:30",)], "s string")
        assert df.select(parse_order_ts(F.col("s"))).first()[0] == dt.datetime(2019, 3, 10, 2, 30)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_integers_and_prices(spark):
    df = spark.createDataFrame([("00020001234", "$1,299.00"), ("-7", "12.5$"), ("1.5", "USD 12.00"),
                                ("99999999999999999999", "12..5"), ("", "$ 40"),
                                ("12", "123456789.00")], "i string, p string")
    got = df.select(parse_long(F.col("i")), parse_price(F.col("p"))).collect()
    assert [tuple(r) for r in got] == [(20001234, None), (-7, Decimal("12.50")), (None, None),
                                       (None, None), (None, Decimal("40.00")), (12, None)]
