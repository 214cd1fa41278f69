"""Every model against its independent DuckDB statement over the same raw tables."""

from __future__ import annotations

import pytest

from tests.conftest import assert_same_rows, duck_for
from tidemart import jobs
from tidemart.plans import enrich, models

CASES = [
    ("enrich_orders", jobs.enrich_orders, enrich.ENRICH_ORDERS_SQL),
    ("parse_order_timestamps", jobs.parse_order_timestamps, enrich.PARSE_ORDER_TIMESTAMPS_SQL),
    ("stg_orders", jobs.stg_orders, models.STG_ORDERS_SQL),
    ("fct_orders", jobs.fct_orders, models.FCT_ORDERS_SQL),
    ("dim_product", jobs.dim_product, models.DIM_PRODUCT_SQL),
    ("dim_customer", jobs.dim_customer, models.DIM_CUSTOMER_SQL),
    ("dim_seller", jobs.dim_seller, models.DIM_SELLER_SQL),
    ("dim_date", jobs.dim_date, models.DIM_DATE_SQL),
    ("agg_monthly_orders", jobs.agg_monthly_orders, models.AGG_MONTHLY_ORDERS_SQL),
    ("agg_category_performance", jobs.agg_category_performance, models.AGG_CATEGORY_PERFORMANCE_SQL),
    ("agg_delivery_performance", jobs.agg_delivery_performance, models.AGG_DELIVERY_PERFORMANCE_SQL),
    ("agg_payment_analysis", jobs.agg_payment_analysis, models.AGG_PAYMENT_ANALYSIS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_model_matches_sql(spark, data_root, folder, name, job, sql):
    source = f"{data_root}/{folder}"
    result = job(spark, source)
    expected = duck_for(source).execute(sql).fetchall()
    assert_same_rows(result, expected)
