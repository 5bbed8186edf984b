"""Report rules that the delivered tables do not exercise on their own."""

import datetime as dt
from decimal import Decimal

from tillstar.plans import reports

WIDE_SCHEMA = ("order_id bigint, order_ts timestamp_ntz, order_date date, month int, quarter int, "
               "year int, is_weekend boolean, customer_id bigint, customer_name string, "
               "gender string, product_id bigint, product_name string, supplier_id bigint, "
               "supplier_name string, store_id bigint, store_name string, quantity int, "
               "unit_price decimal(10,2), revenue decimal(21,2)")


def wide_rows(spark, sales):
    """Sales rows from (product_id, quantity[, supplier_name, year]) tuples; made up for the test."""
    rows = []
    for i, s in enumerate(sales):
        product, qty = s[0], s[1]
        supplier = s[2] if len(s) > 2 else "Acme"
        year = s[3] if len(s) > 3 else 2019
        ts = dt.datetime(year, 1 + i % 12, 1, 10, 0)
        rows.append((i, ts, ts.date(), ts.month, (ts.month - 1) // 3 + 1, year, False, 1, "Cy",
                     None, product, f"P{product}", 7, supplier, 3, "Main", qty,
                     Decimal("1.50"), Decimal(qty) * Decimal("1.50")))
    return spark.createDataFrame(rows, WIDE_SCHEMA)


def test_anomalies_exact_boundaries(spark):
    sales = ([(1, 1)] * 9 + [(1, 11)] + [(2, q) for q in (1, 1, 1, 1, 6)]
             + [(3, q) for q in (1, 1, 1, 1, 2, 4)] + [(4, 7)])
    got = reports.product_quantity_anomalies(wide_rows(spark, sales)).collect()
    assert [(r["product_id"], r["quantity"]) for r in got] == [(1, 11), (3, 4)]
    assert got[0]["avg_quantity"] == 2.0 and got[0]["quantity_deviation"] == 9.0


def test_rollup_levels_and_name_match(spark):
    sales = [(1, 2, "Wéntur Imports"), (1, 3, "WENTUR IMPORTS"), (2, 1, " wentur imports "),
             (3, 5, "Other"), (1, 4, "Wentur Imports", 2020)]
    got = reports.supplier_product_month_rollup(wide_rows(spark, sales)).collect()
    subtotals = sorted((r["grouping_level"], r["product_id"] or 0, r["total_sales"])
                       for r in got if r["grouping_level"] != 0)
    assert subtotals == [(1, 1, Decimal("7.50")), (1, 2, Decimal("1.50")),
                         (3, 1, Decimal("7.50")), (3, 2, Decimal("1.50")),
                         (7, 0, Decimal("9.00"))]
    assert got[0]["grouping_level"] == 7  # nulls first


def test_rollup_of_nothing_is_empty(spark):
    assert reports.supplier_product_month_rollup(wide_rows(spark, [(1, 1, "Other")])).count() == 0


def test_pivot_zero_quarters(spark):
    got = reports.product_quarter_revenue_pivot(wide_rows(spark, [(1, 2)])).first()
    assert (got["q1_sales"], got["q2_sales"], got["yearly_sales"]) == (
        Decimal("3.00"), Decimal("0.00"), Decimal("3.00"))


def test_top_k_ties_go_to_smaller_id(spark):
    got = reports.top_products_per_store(wide_rows(spark, [(5, 2), (4, 2), (6, 1)]), k=2).collect()
    assert [(r["rank"], r["product_id"]) for r in got] == [(1, 4), (2, 5)]
