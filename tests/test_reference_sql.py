"""Every query with reference SQL returns what that SQL returns on the delivered tables."""

import pytest

from tests.compare import assert_same_rows
from tillstar.oracles import ORACLE_SQL
from tillstar.plans import jobs

ORDERED = {"supplier_quarter_month_revenue", "product_quarter_revenue_pivot",
           "weekend_top_products", "top_customers_by_revenue", "store_product_month_revenue"}


# Queries over folders and streams are compared where their jobs live.
BATCH_QUERIES = sorted(name for name in ORACLE_SQL if hasattr(jobs, f"{name}_job"))


@pytest.mark.parametrize("name", BATCH_QUERIES)
def test_matches_reference_sql(spark, small_tables, name):
    job = getattr(jobs, f"{name}_job")
    assert_same_rows(job(spark, small_tables), ORACLE_SQL[name], small_tables,
                     ordered=name in ORDERED)
