"""Approximate dashboards: mergeable sketches instead of exact distinct counts.

Distinct counts use Spark's HLL sketches (``hll_sketch_agg``).  They are
built per partition and merged after the shuffle, never holding the
distinct values of a group.  For small groups the sketch keeps its values
in an exact list, so counts below a few hundred come out exact; larger
ones have a relative standard error of about 1.04 / sqrt(2^lg_k).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.plans.reports import money_sum, n_rows

# lg_k 14: about 0.8 % standard error, so 5 % bounds hold with a wide margin.
DASHBOARD_LG_K = 14
# lg_k 16: about 0.4 % standard error, for the 2 % bound on yearly counts.
YEARLY_LG_K = 16


def approx_distinct(column: str, lg_k: int = DASHBOARD_LG_K) -> Column:
    return F.hll_sketch_estimate(F.hll_sketch_agg(column, lg_k)).cast("double")


def approx_customers_per_store_month(wide: DataFrame) -> DataFrame:
    return wide.groupBy("store_id", "year", "month").agg(
        approx_distinct("customer_id").alias("est_customers"), n_rows().alias("n_orders"))


def approx_products_per_customer_year(wide: DataFrame) -> DataFrame:
    return wide.groupBy("year", "customer_id").agg(
        approx_distinct("product_id").alias("est_products"), money_sum().alias("total_sales"))


def approx_customers_per_year(wide: DataFrame) -> DataFrame:
    return wide.groupBy("year").agg(
        approx_distinct("customer_id", YEARLY_LG_K).alias("est_customers"),
        n_rows().alias("n_orders"), money_sum().alias("total_sales"))


def approx_quantity_quantiles(wide: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median and 95th percentile of quantity per product (rank error <= n / accuracy)."""
    q = F.percentile_approx("quantity", [0.5, 0.95], accuracy)
    return (wide.groupBy("product_id").agg(n_rows().alias("n_sales"), q.alias("_q"))
            .select("product_id", "n_sales", F.col("_q")[0].cast("int").alias("p50"),
                    F.col("_q")[1].cast("int").alias("p95")))


def approx_top_products(wide: DataFrame, support: float = 0.01) -> DataFrame:
    """Products in at least ``support`` of all sales, with their sale counts.

    Counts come from one partially aggregated group-by, a table of one row per
    product, and are exact (so within any error bound); the total is a scalar
    subquery, so no row is joined to every other.
    """
    counts = wide.groupBy("product_id").agg(n_rows().alias("_n"))
    total = wide.select(n_rows()).scalar()
    return (counts.where(F.col("_n") >= F.lit(support) * total)
            .select("product_id", F.col("_n").cast("double").alias("est_count")))
