"""The star schema: five dimensions and one fact derived from the sales.

Every table comes from the keyed sales by a projection, and the dimensions by
a ``distinct`` (a partially aggregated shuffle); the fact needs no joins
because its keys are computed from the same attributes as the dimensions'.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.functions.calendar import date_parts
from tillstar.operators.keys import (CUSTOMER_ATTRIBUTES, PRODUCT_ATTRIBUTES,
                                     STORE_ATTRIBUTES, SUPPLIER_ATTRIBUTES)
from tillstar.operators.orders import revenue
from tillstar.schemas import SALES_WIDE_COLUMNS

DIMENSION_COLUMNS = {
    "dim_customer": ["customer_key", *CUSTOMER_ATTRIBUTES],
    "dim_supplier": ["supplier_key", *SUPPLIER_ATTRIBUTES],
    "dim_store": ["store_key", *STORE_ATTRIBUTES],
    "dim_product": ["product_key", *PRODUCT_ATTRIBUTES, "supplier_key", "store_key"],
    "dim_date": ["date_key", "order_ts", "order_date", "day", "month", "quarter", "year",
                 "is_weekend"],
}
DIMENSION_KEYS = {name: cols[0] for name, cols in DIMENSION_COLUMNS.items()}
FACT_COLUMNS = ["order_id", "customer_key", "product_key", "supplier_key", "store_key",
                "date_key", "quantity", "unit_price", "year"]

# Foreign keys of the star: (constraint, child table, key column, parent table).
FOREIGN_KEYS = [
    ("fk_fact_customer", "fact_sales", "customer_key", "dim_customer"),
    ("fk_fact_product", "fact_sales", "product_key", "dim_product"),
    ("fk_fact_supplier", "fact_sales", "supplier_key", "dim_supplier"),
    ("fk_fact_store", "fact_sales", "store_key", "dim_store"),
    ("fk_fact_date", "fact_sales", "date_key", "dim_date"),
    ("fk_product_supplier", "dim_product", "supplier_key", "dim_supplier"),
    ("fk_product_store", "dim_product", "store_key", "dim_store"),
]
PRIMARY_KEYS = [
    ("pk_dim_customer", "dim_customer", "customer_key"),
    ("pk_dim_supplier", "dim_supplier", "supplier_key"),
    ("pk_dim_store", "dim_store", "store_key"),
    ("pk_dim_product", "dim_product", "product_key"),
    ("pk_dim_date", "dim_date", "date_key"),
    ("pk_fact_sales", "fact_sales", "order_id"),
]


def dimension(keyed_sales: DataFrame, name: str) -> DataFrame:
    """Distinct rows of one dimension from the keyed sales."""
    cols = DIMENSION_COLUMNS[name]
    if name == "dim_date":
        base = keyed_sales.select("date_key", "order_ts").distinct()
        return base.withColumns(date_parts(F.col("order_ts"))).select(*cols)
    return keyed_sales.select(*cols).distinct()


def fact(keyed_sales: DataFrame) -> DataFrame:
    return keyed_sales.select(*FACT_COLUMNS)


def star_tables(keyed_sales: DataFrame) -> dict[str, DataFrame]:
    tables = {name: dimension(keyed_sales, name) for name in DIMENSION_COLUMNS}
    tables["fact_sales"] = fact(keyed_sales)
    return tables


def join_star(tables: dict[str, DataFrame]) -> DataFrame:
    """The fact joined to its dimensions by surrogate keys: one row per sale.

    Supplier and store are reached through the product row, whose
    ``supplier_key``/``store_key`` point at the rows the sale was loaded with.
    """
    # The fact's own year (its partition column) is kept, so year filters prune files.
    f = tables["fact_sales"].drop("supplier_key", "store_key")
    cust = tables["dim_customer"].select("customer_key", "customer_id", "customer_name", "gender")
    prod = tables["dim_product"].select("product_key", "product_id", "product_name",
                                        "supplier_key", "store_key")
    supp = tables["dim_supplier"].select("supplier_key", "supplier_id", "supplier_name")
    store = tables["dim_store"].select("store_key", "store_id", "store_name")
    date = tables["dim_date"].select("date_key", "order_ts", "order_date", "month",
                                     "quarter", "is_weekend")
    wide = (f.join(date, "date_key").join(cust, "customer_key").join(prod, "product_key")
            .join(supp, "supplier_key").join(store, "store_key"))
    return wide.withColumn("revenue", revenue()).select(*SALES_WIDE_COLUMNS)
