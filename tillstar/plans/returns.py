"""How likely customers are to buy again soon.

Customers are compared with those who looked alike at earlier points in time: how
long ago they last bought, measured in their own usual gap, and how often they
bought. The share of those who came back, drawn towards the share of all, is the
estimate. Everything is counted in Spark; the table of shares has a few dozen rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.plans.insights import WALK_IN_CUSTOMER, utc_seconds

DAY = 86_400
HORIZON_DAYS = 90
# Earlier points in time to learn from, each one horizon before the next.
LOOK_BACKS = 4
SHARED_CUSTOMERS = 20.0
RECENCY_DAYS = (7, 15, 30, 60, 90, 180, 365)
FREQUENCY_STEPS = (1, 2, 4, 8, 16, 32, 64, 128)


def _step(value: Column, limits: tuple[int, ...]) -> Column:
    return sum(F.when(value > limit, 1).otherwise(0) for limit in limits)


def customers_at(sales: DataFrame, moments: list[int]) -> DataFrame:
    """(moment, customer_id, recency, frequency, returned): customers with a sale up to each moment, in seconds since 1970.

    ``sales`` has customer_id and at. ``recency`` and ``frequency`` are coarse steps; ``returned``
    tells whether a sale follows within the horizon.
    """
    at = F.explode(F.array(*(F.lit(m).cast("long") for m in moments))).alias("moment")
    seen = sales.select("customer_id", "at", at).where(F.col("at") <= F.col("moment") + HORIZON_DAYS * DAY)
    before = F.col("at") <= F.col("moment")
    per_customer = seen.groupBy("moment", "customer_id").agg(
        F.max(F.when(before, F.col("at"))).alias("last"), F.count(F.when(before, 1)).alias("n"),
        F.max(~before).alias("returned")).where("n > 0")
    return per_customer.select("moment", "customer_id", "returned", _step((F.col("moment") - F.col("last")) / DAY, RECENCY_DAYS).alias("recency"),
                               _step(F.col("n"), FREQUENCY_STEPS).alias("frequency"))


def _estimated(sales: DataFrame, moment: int) -> DataFrame:
    """Customers at ``moment`` with the share of earlier look-alikes that returned, from sales up to then."""
    known = sales.where(F.col("at") <= moment)
    past = customers_at(known, [moment - i * HORIZON_DAYS * DAY for i in range(1, LOOK_BACKS + 1)])
    overall = past.agg(F.coalesce(F.avg(F.col("returned").cast("double")), F.lit(0.5))).first()[0]
    shares = past.groupBy("recency", "frequency").agg(F.count("*").alias("alike"), F.count(F.when(F.col("returned"), 1)).alias("back"))
    now = customers_at(sales, [moment])
    return (now.join(F.broadcast(shares), ["recency", "frequency"], "left")
            .select("customer_id", "returned", ((F.coalesce("back", F.lit(0)) + SHARED_CUSTOMERS * overall)
                                                / (F.coalesce("alike", F.lit(0)) + SHARED_CUSTOMERS)).alias("return_probability")))


def predict_customer_return(sales: DataFrame, walk_in: int = WALK_IN_CUSTOMER) -> DataFrame:
    """Each customer's probability to buy within 90 days after the last sale, and a test on the last 90 days.

    Test rows are estimated from sales up to 90 days before the last one and tell who ``returned``.
    """
    timed = sales.where(F.col("customer_id") != walk_in).select("customer_id", utc_seconds(F.col("order_ts")).alias("at"))
    last = timed.agg(F.max("at")).first()[0] or 0
    test = _estimated(timed, last - HORIZON_DAYS * DAY).withColumn("is_test", F.lit(True))
    future = _estimated(timed, last).withColumns({"is_test": F.lit(False), "returned": F.lit(None).cast("boolean")})
    return test.unionByName(future).select("customer_id", "is_test", "returned", "return_probability")
