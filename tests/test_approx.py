"""Approximate dashboards stay within their error bounds of the exact answers."""

from pyspark.sql import functions as F

from tillstar.plans import approx, jobs


def test_distinct_estimates_within_bounds(spark, medium_tables):
    wide = jobs.sales_wide(spark, medium_tables)
    est = approx.approx_customers_per_store_month(wide)
    exact = wide.groupBy("store_id", "year", "month").agg(F.count_distinct("customer_id").alias("x"))
    rows = est.join(exact, ["store_id", "year", "month"]).collect()
    assert rows
    for r in rows:
        if r["x"] < 100:
            assert r["est_customers"] == r["x"]
        else:
            assert abs(r["est_customers"] - r["x"]) <= 0.05 * r["x"]
    yearly = approx.approx_customers_per_year(wide).join(
        wide.groupBy("year").agg(F.count_distinct("customer_id").alias("x")), "year").collect()
    for r in yearly:
        assert abs(r["est_customers"] - r["x"]) <= 0.02 * r["x"]


def test_quantiles_are_nearest_rank_within_tolerance(spark, medium_tables):
    wide = jobs.sales_wide(spark, medium_tables)
    got = {r["product_id"]: r for r in approx.approx_quantity_quantiles(wide).collect()}
    per_product = wide.groupBy("product_id").agg(F.sort_array(F.collect_list("quantity")).alias("q"))
    import math
    for r in per_product.collect():
        qs, n = r["q"], len(r["q"])
        tol = max(1, int(0.01 * n))
        for p, col in ((0.5, "p50"), (0.95, "p95")):
            target = math.ceil(p * n)
            value = got[r["product_id"]][col]
            ranks = [i + 1 for i, v in enumerate(qs) if v == value]
            assert ranks and min(abs(k - target) for k in ranks) <= tol


def test_heavy_hitters(spark, medium_tables):
    wide = jobs.sales_wide(spark, medium_tables)
    n = wide.count()
    exact = {r["product_id"]: r["c"] for r in wide.groupBy("product_id").agg(F.count("*").alias("c")).collect()}
    got = {r["product_id"]: r["est_count"] for r in approx.approx_top_products(wide).collect()}
    assert set(got) == {p for p, c in exact.items() if c >= 0.01 * n}
    assert all(abs(got[p] - exact[p]) <= 0.001 * n for p in got)
