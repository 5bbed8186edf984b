"""Column lists and schemas shared by the jobs."""

from __future__ import annotations

from pyspark.sql.types import (IntegerType, LongType, StringType, StructField,
                               StructType, TimestampType)

# Order in which delivered lines arrived: file arrival time, file name, line.
ARRIVAL_ORDER = ("received_at", "source_file", "line_no")

LINE_TABLE_SCHEMA = StructType([
    StructField("line_id", LongType()),
    StructField("source_file", StringType()),
    StructField("line_no", IntegerType()),
    StructField("received_at", TimestampType()),
    StructField("line", StringType()),
])

# Explicit all-text schema of a delivered file read as text: one line per row.
TEXT_FILE_SCHEMA = StructType([StructField("value", StringType())])

FEED_HEADER = "OrderID,OrderDate,ProductID,CustomerID,CustomerName,Gender,QuantityOrdered"
MASTER_HEADER = "ProductID,ProductName,ProductPrice,SupplierID,SupplierName,StoreID,StoreName"

RAW_FIELDS = [f"f{i}" for i in range(7)]
LINE_COLUMNS = ["source_file", "line_no", "received_at"]

TRANSACTION_COLUMNS = ["order_id", "order_ts", "product_id", "customer_id",
                       "customer_name", "gender", "quantity"]
MASTER_COLUMNS = ["product_id", "product_name", "unit_price", "supplier_id",
                  "supplier_name", "store_id", "store_name"]
MASTER_ATTRIBUTES = MASTER_COLUMNS[1:]

SALES_COLUMNS = ["order_id", "source_file", "line_no", "received_at", "order_ts",
                 "order_date", "day", "month", "quarter", "year", "is_weekend",
                 "product_id", "customer_id", "customer_name", "gender", "quantity",
                 "product_name", "unit_price", "revenue", "supplier_id",
                 "supplier_name", "store_id", "store_name"]

SALES_WIDE_COLUMNS = ["order_id", "order_ts", "order_date", "month", "quarter", "year",
                      "is_weekend", "customer_id", "customer_name", "gender",
                      "product_id", "product_name", "supplier_id", "supplier_name",
                      "store_id", "store_name", "quantity", "unit_price", "revenue"]

DIMENSIONS = ("dim_customer", "dim_supplier", "dim_store", "dim_product", "dim_date")
STAR_TABLES = DIMENSIONS + ("fact_sales",)

# Stored warehouse tables.  Every table is partitioned by the ``load_id`` of
# the load that wrote it, so a retried load replaces exactly its own rows;
# within a load the fact is partitioned by ``year``, so year filters prune files.
STAR_SCHEMAS = {
    "dim_customer": "customer_key bigint, customer_id bigint, customer_name string, "
                    "gender string, load_id string",
    "dim_supplier": "supplier_key bigint, supplier_id bigint, supplier_name string, "
                    "load_id string",
    "dim_store": "store_key bigint, store_id bigint, store_name string, load_id string",
    "dim_product": "product_key bigint, product_id bigint, product_name string, "
                   "supplier_id bigint, supplier_name string, store_id bigint, "
                   "store_name string, supplier_key bigint, store_key bigint, load_id string",
    "dim_date": "date_key bigint, order_ts timestamp_ntz, order_date date, day int, "
                "month int, quarter int, year int, is_weekend boolean, load_id string",
    "fact_sales": "order_id bigint, customer_key bigint, product_key bigint, "
                  "supplier_key bigint, store_key bigint, date_key bigint, quantity int, "
                  "unit_price decimal(10,2), year int, load_id string",
}
STAR_PARTITIONS = {name: ["load_id"] for name in STAR_SCHEMAS}
STAR_PARTITIONS["fact_sales"] = ["load_id", "year"]

# Flat copy of the loaded sales, written with the fact from the same rows,
# so reports scan one table instead of joining the star each time.
WIDE_SCHEMA = ("order_id bigint, order_ts timestamp_ntz, order_date date, month int, "
               "quarter int, is_weekend boolean, customer_id bigint, customer_name string, "
               "gender string, product_id bigint, product_name string, supplier_id bigint, "
               "supplier_name string, store_id bigint, store_name string, quantity int, "
               "unit_price decimal(10,2), revenue decimal(21,2), load_id string, year int")

SIDE_SCHEMAS = {
    "sales_wide": WIDE_SCHEMA,
    # Ids of the stored orders by range, so a load looks up only the ranges it touches.
    "order_ids": "order_id bigint, load_id string, id_range bigint",
    "feed_rejects": "source_file string, line_no int, received_at timestamp, line string, "
                    "reject_reason string, load_id string",
    "master_rejects": "source_file string, line_no int, received_at timestamp, line string, "
                      "reject_reason string, load_id string",
    "unmatched_transactions": "source_file string, line_no int, received_at timestamp, "
                              "order_id bigint, order_ts timestamp_ntz, product_id bigint, "
                              "customer_id bigint, customer_name string, gender string, "
                              "quantity int, load_id string",
    # Files taken back out of the warehouse; loads skip them.
    "withdrawn_files": "source_file string, load_id string",
}
