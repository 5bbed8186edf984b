"""Demand of the next months, product by product.

A product's forecast is its average month since its first sale times a seasonal
factor for the calendar month. The factor comes from the product's own earlier
years as far as it sold enough there, and from all products otherwise. Everything
needed is summed up in one pass over the monthly units, so the size of a product's
history makes no difference.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HORIZON = 3
# Units that the seasonal factor of all products counts for beside a product's own.
SHARED_UNITS = 60.0


def month_number(date: Column) -> Column:
    return F.year(date) * 12 + F.month(date) - 1


def month_start(number: Column) -> Column:
    return F.make_date(F.floor(number / 12).cast("int"), (number % 12 + 1).cast("int"), F.lit(1))


def forecast_months(monthly: DataFrame, first_month: int) -> DataFrame:
    """(product_id, month, forecast_units) for the ``HORIZON`` months from ``first_month``, from earlier months only.

    ``monthly`` has product_id, month (number) and units of every month with sales.
    """
    def same_season(target: int) -> Column:
        return F.col("month") % 12 == target % 12
    targets = range(first_month, first_month + HORIZON)
    history = monthly.where(F.col("month") < first_month).groupBy("product_id").agg(
        F.min("month").alias("since"), F.sum("units").alias("total"),
        F.array(*(F.coalesce(F.sum(F.when(same_season(t), F.col("units"))), F.lit(0)) for t in targets)).alias("seasons"))
    level = F.greatest(F.col("total") / (first_month - F.col("since")), F.lit(0.0))
    # Months since the first sale that fall in the season of the target month.
    expected = F.col("level") * (F.floor((first_month - 1 - F.col("month")) / 12) - F.floor((F.col("since") - 1 - F.col("month")) / 12))
    seasonal = (history.withColumn("level", level)
                .select("product_id", "since", "level", F.posexplode("seasons").alias("ahead", "sold"))
                .withColumn("month", F.col("ahead") + first_month).withColumn("expected", expected))
    shared = seasonal.groupBy("month").agg(
        F.coalesce(F.greatest(F.try_divide(F.sum("sold"), F.sum("expected")), F.lit(0.0)), F.lit(1.0)).alias("shared"))
    own = (F.col("sold") + SHARED_UNITS * F.col("shared")) / (F.col("expected") + SHARED_UNITS)
    return (seasonal.join(F.broadcast(shared), "month")
            .select("product_id", "month", F.greatest(F.col("level") * own, F.lit(0.0)).alias("forecast_units")))


def forecast_product_demand(sales: DataFrame) -> DataFrame:
    """Units of the next three months per product, and of the last three as a test.

    Test rows are forecast from what was sold before them and carry the actual units. All
    products with a sale in the history used get a row; without sales there are none.
    """
    monthly = (sales.groupBy("product_id", month_number(F.col("order_ts")).alias("month"))
               .agg(F.sum("quantity").cast("long").alias("units")))
    last = monthly.agg(F.max("month")).first()[0] or 0
    actual = monthly.where(F.col("month") > last - HORIZON)
    test = (forecast_months(monthly, last - HORIZON + 1).join(actual, ["product_id", "month"], "left")
            .withColumns({"is_test": F.lit(True), "actual_units": F.coalesce("units", F.lit(0).cast("long"))}))
    future = forecast_months(monthly, last + 1).withColumns({"is_test": F.lit(False), "actual_units": F.lit(None).cast("long")})
    columns = ["product_id", month_start(F.col("month")).alias("month_start"), "is_test", "actual_units", "forecast_units"]
    return reduce(DataFrame.unionByName, [part.select(*columns) for part in (test, future)])
