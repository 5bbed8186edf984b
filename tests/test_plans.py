"""Physical plans: no Python UDFs, no Cartesian products, pruning and partial limits."""

import contextlib
import io

import pytest

from tillstar.plans import jobs, reports


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


JOB_NAMES = sorted(n[:-4] for n in dir(jobs) if n.endswith("_job")
                   and n not in {"load_warehouse_batch_job", "load_warehouse_incremental_job",
                                 "create_warehouse_job", "register_report_views_job"})


@pytest.mark.parametrize("name", JOB_NAMES)
def test_no_python_udf_or_cartesian_product(spark, small_tables, name):
    plan = plan_text(getattr(jobs, f"{name}_job")(spark, small_tables))
    for forbidden in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                      "BroadcastNestedLoopJoin"):
        assert forbidden not in plan, (name, forbidden)


def test_year_filter_prunes_partitions(spark, small_tables):
    plan = plan_text(reports.product_quarter_revenue_pivot(jobs.flat_sales(spark, small_tables)))
    filters = next(line for line in plan.splitlines() if line.startswith("PartitionFilters"))
    assert "isnotnull(year" in filters and "(year" in filters and "= 2019)" in filters


def test_report_reads_only_its_columns(spark, small_tables):
    plan = plan_text(reports.store_product_units(jobs.flat_sales(spark, small_tables)))
    schemas = [line for line in plan.splitlines()
               if line.startswith("ReadSchema") and line != "ReadSchema: struct<load_id:string>"]
    assert schemas == ["ReadSchema: struct<product_id:bigint,store_id:bigint,quantity:int>"]


def test_first_row_per_order_is_limited_before_the_shuffle(spark, small_tables):
    plan = plan_text(jobs.dedup_orders_job(spark, small_tables))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_aggregations_are_partial_before_the_shuffle(spark, small_tables):
    plan = plan_text(reports.customer_store_month_sales(jobs.flat_sales(spark, small_tables)))
    assert "partial_count" in plan or "partial_sum" in plan
