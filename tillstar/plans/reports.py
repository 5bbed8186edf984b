"""OLAP reports over the flat sales (``sales_wide``) of the stored star.

Every report is a grouped aggregation that Spark computes partially on the
map side before its shuffle, so hot keys (a best-selling product, the walk-in
account) are combined before they are exchanged.  Revenue sums are exact
decimals, widened to decimal(38,2).  Stores, suppliers and products are
grouped by business id unless a report says otherwise; names are matched
ignoring case and accents only where a report filters by name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstar.functions.text import name_equals

MONEY = "decimal(38,2)"

# Report parameters used when a caller gives none.
DEFAULT_SUPPLIER = "Wentur Imports"
DEFAULT_STORE = "Riverside Digital Store"
DEFAULT_YEAR = 2019


def money_sum(column: str | Column = "revenue") -> Column:
    return F.sum(column).cast(MONEY)


def money_or_zero(value: Column) -> Column:
    return F.coalesce(value.cast(MONEY), F.lit(0).cast(MONEY))


def n_rows() -> Column:
    return F.count(F.lit(1))


def units_sum() -> Column:
    return F.sum("quantity").cast("bigint")


def store_month_revenue(wide: DataFrame) -> DataFrame:
    """Orders, units and revenue per store, year and month."""
    return wide.groupBy("store_id", "year", "month").agg(
        n_rows().alias("n_orders"), units_sum().alias("total_units"),
        money_sum().alias("total_sales"))


def daily_store_revenue(wide: DataFrame) -> DataFrame:
    """Daily orders, units and revenue per store; a late sale counts on its own day."""
    return wide.groupBy("order_date", "store_id").agg(
        n_rows().alias("n_orders"), units_sum().alias("total_units"),
        money_sum().alias("total_sales"))


def top_products_per_store(wide: DataFrame, k: int = 3) -> DataFrame:
    """Each store's k products with the most revenue; ties to the smaller product id.

    The rank filter lets Spark keep only the top k per store in each map task
    before the shuffle, however many products a store sells.
    """
    per_product = wide.groupBy("store_id", "product_id").agg(money_sum().alias("total_sales"))
    w = Window.partitionBy("store_id").orderBy(F.col("total_sales").desc(), F.col("product_id").asc())
    ranked = per_product.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select("store_id", "rank", "product_id", "total_sales")


def customer_year_revenue(wide: DataFrame) -> DataFrame:
    """Orders, distinct products and revenue per customer id and year."""
    return wide.groupBy("year", "customer_id").agg(
        n_rows().alias("n_orders"), F.count_distinct("product_id").alias("unique_products"),
        money_sum().alias("total_sales"))


def weekend_weekday_revenue(wide: DataFrame) -> DataFrame:
    """Each product's sales and revenue split between weekends and weekdays."""
    wk = F.col("is_weekend")
    return wide.groupBy("product_id").agg(
        F.count(F.when(wk, 1)).alias("weekend_orders"),
        money_or_zero(F.sum(F.when(wk, F.col("revenue")))).alias("weekend_sales"),
        F.count(F.when(~wk, 1)).alias("weekday_orders"),
        money_or_zero(F.sum(F.when(~wk, F.col("revenue")))).alias("weekday_sales"))


def gender_month_revenue(wide: DataFrame) -> DataFrame:
    """Orders, customers and revenue per year, month and stored gender value."""
    return wide.groupBy("year", "month", "gender").agg(
        n_rows().alias("n_orders"), F.count_distinct("customer_id").alias("n_customers"),
        money_sum().alias("total_sales"))


def _quarter_sums(quarter: Column) -> list[Column]:
    return [money_or_zero(F.sum(F.when(quarter == q, F.col("revenue")))).alias(f"q{q}_sales")
            for q in range(1, 5)]


def supplier_quarter_pivot(wide: DataFrame) -> DataFrame:
    """Supplier revenue per year spread over its four quarters, zeros where none."""
    grouped = wide.groupBy("supplier_id", "year").agg(*_quarter_sums(F.col("quarter")))
    yearly = sum((F.col(f"q{q}_sales") for q in range(2, 5)), F.col("q1_sales"))
    return grouped.withColumn("yearly_sales", yearly.cast(MONEY))


def store_product_revenue_rollup(wide: DataFrame) -> DataFrame:
    """Revenue by store and product with store subtotals and a grand total."""
    return (wide.rollup("store_id", "product_id")
            .agg(F.grouping_id().cast("int").alias("grouping_level"),
                 units_sum().alias("total_units"), money_sum().alias("total_sales"))
            .select("store_id", "product_id", "grouping_level", "total_units", "total_sales"))


def supplier_product_share(wide: DataFrame) -> DataFrame:
    """Each product's share of its supplier's all-time revenue."""
    per_product = wide.groupBy("supplier_id", "product_id").agg(money_sum().alias("product_sales"))
    per_supplier = per_product.groupBy("supplier_id").agg(
        F.sum("product_sales").cast(MONEY).alias("supplier_sales"))
    joined = per_product.join(per_supplier, "supplier_id")
    share = F.when(F.col("supplier_sales") != 0,
                   F.col("product_sales").cast("double") / F.col("supplier_sales").cast("double"))
    return joined.select("supplier_id", "product_id", "product_sales", "supplier_sales",
                         share.alias("share"))


def supplier_quarter_month_revenue(wide: DataFrame) -> DataFrame:
    """Revenue by supplier, quarter and month; the same month of all years added."""
    return (wide.groupBy("supplier_id", "supplier_name", "quarter", "month")
            .agg(money_sum().alias("total_sales"))
            .orderBy("supplier_id", "quarter", "month"))


def supplier_product_month_rollup(wide: DataFrame, supplier_name: str = DEFAULT_SUPPLIER,
                                  year: int = DEFAULT_YEAR) -> DataFrame:
    """Monthly product revenue of one supplier and year with subtotals.

    Rolls up (product_id, product_name, month): detail rows are level 0, per
    product and name level 1, per product id level 3 and the grand total 7.
    """
    matching = wide.where(name_equals(F.col("supplier_name"), supplier_name)
                          & (F.col("year") == year))
    return (matching.rollup("product_id", "product_name", "month")
            .agg(money_sum().alias("total_sales"),
                 F.grouping_id().cast("int").alias("grouping_level"))
            .orderBy(F.col("product_id").asc_nulls_first(), F.col("month").asc_nulls_first()))


def weekend_top_products(wide: DataFrame, k: int = 5) -> DataFrame:
    """The k products with the most weekend sales (counted as sales)."""
    return (wide.where(F.col("is_weekend"))
            .groupBy("product_id", "product_name").agg(n_rows().alias("sales_count"))
            .orderBy(F.col("sales_count").desc(), F.col("product_id").asc(),
                     F.col("product_name").asc_nulls_first())
            .limit(k))


def product_quarter_revenue_pivot(wide: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Product revenue per quarter of one year beside the yearly total."""
    grouped = (wide.where(F.col("year") == year)
               .groupBy("product_id", "product_name")
               .agg(*_quarter_sums(F.col("quarter")), money_sum().alias("yearly_sales")))
    return grouped.orderBy("product_id", "product_name")


def product_quantity_anomalies(wide: DataFrame, sigmas: float = 2, offset: int = 0,
                               limit: int = 1000) -> DataFrame:
    """Quantities more than ``sigmas`` population deviations from their product's mean.

    Decided exactly in integers: ``(n*q - S1)^2 > k^2 * (n*S2 - S1^2)`` where
    S1 and S2 are the product's sums of quantity and squared quantity, so a
    quantity exactly k deviations away is not flagged.  Sales are first
    reduced to (product, quantity) counts; the per-product sums then run over
    those few rows.
    """
    from decimal import Decimal
    big = "decimal(38,0)"
    per_q = wide.groupBy("product_id", "product_name", "quantity").agg(n_rows().alias("c"))
    w = Window.partitionBy("product_id", "product_name")
    q = F.col("quantity").cast(big)
    c = F.col("c").cast(big)
    stats = per_q.withColumns({
        "n": F.sum(c).over(w).cast(big),
        "s1": F.sum(c * q).over(w).cast(big),
        "s2": F.sum(c * q * q).over(w).cast(big),
    })
    k2 = Decimal(repr(sigmas)) ** 2
    lhs = (F.col("n") * q - F.col("s1")) * (F.col("n") * q - F.col("s1"))
    rhs = F.lit(k2) * (F.col("n") * F.col("s2") - F.col("s1") * F.col("s1"))
    mean = F.col("s1").cast("double") / F.col("n").cast("double")
    anomalies = stats.where(lhs > rhs).select(
        "product_id", "product_name", "quantity", mean.alias("avg_quantity"),
        F.abs(mean - F.col("quantity").cast("double")).alias("quantity_deviation"))
    ordered = anomalies.orderBy(F.col("product_id").asc_nulls_first(),
                                F.col("product_name").asc_nulls_first(),
                                F.col("quantity").asc_nulls_first())
    return ordered.offset(offset).limit(limit) if offset else ordered.limit(limit)


def store_product_units(wide: DataFrame) -> DataFrame:
    """Units per store and product over all time."""
    return wide.groupBy("store_id", "product_id").agg(units_sum().alias("store_total"))


def store_product_month_revenue(wide: DataFrame, store_name: str = DEFAULT_STORE) -> DataFrame:
    """Monthly product revenue within one store; the same month of all years merged."""
    return (wide.where(name_equals(F.col("store_name"), store_name))
            .groupBy("product_id", "product_name", "month")
            .agg(money_sum().alias("total_sales"))
            .orderBy("product_id", "month"))


def supplier_month_units(wide: DataFrame) -> DataFrame:
    """Units per supplier (id and name as stored) and month over all years."""
    return wide.groupBy("supplier_id", "supplier_name", "month").agg(
        units_sum().alias("monthly_sales"))


def top_customers_by_revenue(wide: DataFrame, year: int = DEFAULT_YEAR, k: int = 5) -> DataFrame:
    """The k customers (id and name as stored) with the most revenue in one year."""
    return (wide.where(F.col("year") == year)
            .groupBy("customer_id", "customer_name")
            .agg(F.count_distinct("product_id").alias("unique_products"),
                 money_sum().alias("total_sales"))
            .orderBy(F.col("total_sales").desc(), F.col("customer_id").asc(),
                     F.col("customer_name").asc_nulls_first())
            .limit(k))


def customer_store_month_sales(wide: DataFrame) -> DataFrame:
    """Distinct products and revenue per month, store and customer (id and name)."""
    return wide.groupBy("month", "store_id", "customer_id", "customer_name").agg(
        F.count_distinct("product_id").alias("unique_products"),
        money_sum().alias("total_sales"))


def sales_totals(sales: DataFrame) -> DataFrame:
    """One row of totals: orders, units, revenue, customers and products."""
    return sales.agg(
        n_rows().alias("n_orders"), units_sum().alias("total_units"),
        money_sum().alias("total_revenue"),
        F.count_distinct("customer_id").alias("n_customers"),
        F.count_distinct("product_id").alias("n_products"))


SLICE_COLUMNS = ["order_id", "order_ts", "year", "is_weekend", "customer_id", "product_id",
                 "product_name", "supplier_id", "supplier_name", "store_id", "store_name",
                 "quantity", "unit_price", "revenue"]


def slice_sales(wide: DataFrame, supplier_name: str | None = DEFAULT_SUPPLIER,
                store_name: str | None = None, year: int | None = DEFAULT_YEAR,
                is_weekend: bool | None = None) -> DataFrame:
    """Sales matching every given equality filter (None means no filter).

    Name filters ignore case and accents and compare the whole trimmed name.
    """
    cond = F.lit(True)
    if supplier_name is not None:
        cond = cond & name_equals(F.col("supplier_name"), supplier_name)
    if store_name is not None:
        cond = cond & name_equals(F.col("store_name"), store_name)
    if year is not None:
        cond = cond & F.coalesce(F.col("year") == year, F.lit(False))
    if is_weekend is not None:
        cond = cond & F.coalesce(F.col("is_weekend") == is_weekend, F.lit(False))
    return wide.where(cond).select(*SLICE_COLUMNS)


REPORT_VIEWS = {
    "store_product_units": store_product_units,
    "supplier_month_units": supplier_month_units,
    "customer_store_month_sales": customer_store_month_sales,
}


def register_report_views(wide: DataFrame) -> DataFrame:
    """Create or replace the three named report views; returns their row counts."""
    spark = wide.sparkSession
    counts = []
    for name, report in REPORT_VIEWS.items():
        spark.catalog.dropTempView(name)
        report(wide).createOrReplaceTempView(name)
        counts.append(spark.table(name).agg(n_rows().alias("n_rows"))
                      .select(F.lit(name).alias("view_name"), "n_rows"))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out
