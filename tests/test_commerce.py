import os

import pytest

from strata.plans import checks, commerce
from tests.oracle import assert_same

CASES = [
    (commerce.conform_order_history_job, commerce.CONFORMED_ORDERS_SQL),
    (commerce.fact_orders_job, commerce.FACT_ORDERS_SQL),
    (commerce.daily_sales_job, commerce.DAILY_SALES_SQL),
    (commerce.revenue_by_brand_query, commerce.REVENUE_BY_BRAND_SQL),
    (commerce.conform_customer_history_job, commerce.CONFORMED_CUSTOMERS_SQL),
    (commerce.dim_customers_job, commerce.DIM_CUSTOMERS_SQL),
    (checks.orphan_order_customers, commerce.ORPHAN_ORDER_CUSTOMERS_SQL),
    (commerce.customer_segments_query, commerce.CUSTOMER_SEGMENTS_SQL),
    (commerce.conform_product_history_job, commerce.CONFORMED_PRODUCTS_SQL),
    (commerce.dim_products_query, commerce.DIM_PRODUCTS_SQL),
    (commerce.product_performance_query, commerce.PRODUCT_PERFORMANCE_SQL),
    (checks.negative_margins, commerce.NEGATIVE_MARGINS_SQL),
    (commerce.customer_type2_job, commerce.CUSTOMER_SCD2_SQL),
    (commerce.product_type2_job, commerce.PRODUCT_SCD2_SQL),
    (checks.version_distribution, commerce.VERSION_DISTRIBUTION_SQL),
    (checks.history_freshness, commerce.HISTORY_FRESHNESS_SQL),
]


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql(spark, data_dir, tables, query, sql):
    folder = os.path.join(data_dir, tables)
    assert_same(query(spark, folder), folder, sql)
