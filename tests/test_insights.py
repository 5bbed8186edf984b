"""Forecasts, return predictions, baskets and statements on small made-up sales."""

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from tests.test_streaming import bag
from tillstar.plans import forecast, jobs, returns, statements


def test_forecast_beats_last_year_on_held_back_months(spark, medium_tables):
    rows = forecast.forecast_product_demand(jobs.stored_sales(spark, medium_tables)).collect()
    monthly = {(r["product_id"], r["month"]): r["units"] for r in jobs.stored_sales(spark, medium_tables).groupBy(
        "product_id", F.trunc("order_date", "month").alias("month")).agg(F.sum("quantity").alias("units")).collect()}
    test = [r for r in rows if r["is_test"]]
    assert all(r["actual_units"] == monthly.get((r["product_id"], r["month_start"]), 0) for r in test)
    assert all(r["forecast_units"] >= 0 and r["actual_units"] is None for r in rows if not r["is_test"])
    last_year = sum(abs(monthly.get((r["product_id"], r["month_start"].replace(year=r["month_start"].year - 1)), 0) - r["actual_units"]) for r in test)
    assert sum(abs(r["forecast_units"] - r["actual_units"]) for r in test) < last_year


def test_return_predictions_beat_the_average(spark, medium_tables):
    rows = returns.predict_customer_return(jobs.stored_sales(spark, medium_tables)).collect()
    test = [(r["return_probability"], r["returned"]) for r in rows if r["is_test"]]
    share = sum(back for _, back in test) / len(test)
    assert sum((p - back) ** 2 for p, back in test) / len(test) < 0.95 * share * (1 - share)
    assert 0.8 < sum(p for p, _ in test) / sum(back for _, back in test) < 1.2


def test_no_sales_give_no_forecast(spark):
    none = spark.createDataFrame([], "customer_id long, product_id long, order_ts timestamp_ntz, quantity int")
    assert forecast.forecast_product_demand(none).count() == returns.predict_customer_return(none).count() == 0


def test_an_issued_statement_never_changes(spark, workdir):
    schema = "order_id long, supplier_id long, product_id long, received_at timestamp, order_ts timestamp_ntz, quantity int, unit_price double"

    def orders(*rows):
        return spark.createDataFrame([(i, 1, 2, dt.datetime(2020, *arrived), dt.datetime(2020, *sold), q, 1.5) for i, arrived, sold, q in rows],
                                     schema).withColumn("unit_price", F.col("unit_price").cast("decimal(10,2)"))
    first = [(1, (1, 31), (1, 30), 2), (2, (2, 1), (1, 31), 3), (3, (3, 1), (3, 1), 1)]
    before = statements.issue_statements(spark, orders(*first), workdir, before=dt.date(2020, 3, 1))
    issued = bag(before)
    assert sum(issued.values()) == 2
    late = [(4, (1, 15), (1, 2), 9), (5, (3, 2), (1, 3), -1)]
    after = statements.issue_statements(spark, orders(*first, *late), workdir)
    assert issued <= bag(after) and after.count() == 4
    assert bag(statements.issue_statements(spark, orders(*first, *late), workdir)) == bag(after)


def test_statements_of_many_suppliers_are_written_by_several_tasks(spark, workdir):
    orders = spark.range(40).select(
        F.col("id").alias("supplier_id"), F.lit(2).alias("product_id"), F.lit(dt.datetime(2020, 1, 31)).alias("received_at"),
        F.expr("timestamp_ntz'2020-01-30 00:00:00'").alias("order_ts"), F.lit(1).alias("quantity"), F.lit(3).cast("decimal(10,2)").alias("unit_price"))
    assert statements.issue_statements(spark, orders, workdir).count() == 40
    files = glob.glob(f"{workdir}/run-1/statement_month=*/supplier_id=*/part-*")
    assert len(files) == 40 and len({os.path.basename(file)[:len("part-00000")] for file in files}) > 1
