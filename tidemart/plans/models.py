"""Warehouse models built from the enriched table.

* ``stg_orders``  - the enriched rows with every column cast to its fixed type.
* ``fct_orders``  - one row per (order, item number) with a surrogate key.
* ``dim_*``       - product-category, customer-place, seller and date dimensions.
  They read the staging rows, before deduplication.
* ``agg_*``       - monthly, category, delivery and payment marts. They read the
  fact rows, after deduplication.

Measures follow one shared definition (:mod:`tidemart.functions.measures`).
Revenue differs on purpose between models: the product and seller dimensions
sum ``price`` only, while the customer dimension and the marts sum
``total_item_value`` (price plus freight).
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tidemart.functions import measures as m
from tidemart.functions.calendar import (
    day_name,
    day_of_week,
    is_weekend,
    month_name,
    year_month,
)
from tidemart.functions.columns import quote, sql
from tidemart.functions.keys import surrogate_key
from tidemart.operators.topn import asc, first_per_key
from tidemart.schemas import ENRICHED


# The order that picks the surviving row among rows sharing (order_id,
# order_item_id). Rows still tied on all of these are exact copies.
FACT_DEDUP_ORDER = [
    asc("order_purchase_timestamp"),
    asc("product_id"),
    asc("seller_id"),
    asc("price"),
    asc("freight_value"),
]


def stg_orders(enriched: DataFrame) -> DataFrame:
    """The enriched rows with each column cast to its declared type.

    No filter, trim or deduplication. A value that cannot be cast becomes NULL
    instead of failing the job. Casts to the type a column already has are
    removed by the optimizer.
    """
    actual = dict(enriched.dtypes)
    wanted = [(f.name, f.dataType.simpleString()) for f in ENRICHED.fields]
    if list(actual.items()) == wanted:
        return enriched
    columns = [
        f.name
        if actual.get(f.name) == f.dataType.simpleString()
        else sql(f"try_cast({quote(f.name)} AS {f.dataType.simpleString()})", f.name)
        for f in ENRICHED.fields
    ]
    return enriched.select(*columns)


def fct_orders(stg: DataFrame) -> DataFrame:
    """One row per (order_id, order_item_id) with ``order_item_key`` in front.

    Undated rows are removed (the enrichment already drops them). Among rows
    sharing the pair, the first by purchase time, product, seller, price and
    freight (ascending, NULLs last) is kept; a NULL item number is one value.
    The key is the MD5 of ``order_id-order_item_id``.
    """
    dated = stg.where("order_purchase_date IS NOT NULL")
    deduped = first_per_key(dated, keys=["order_id", "order_item_id"], order=FACT_DEDUP_ORDER)
    return deduped.select(surrogate_key("order_id", "order_item_id", alias="order_item_key"), "*")


def dim_product(stg: DataFrame) -> DataFrame:
    """Per translated category: orders, items, price revenue, mean price and review."""
    return (
        stg.where("product_category_name_english IS NOT NULL")
        .groupBy("product_category_name_english", "product_category_name")
        .agg(
            m.total_orders("total_orders"),
            m.total_order_items("total_order_items"),
            m.total("price", "total_revenue"),
            m.mean("price", "avg_item_price"),
            m.mean("review_score", "avg_review_score"),
        )
    )


def dim_customer(stg: DataFrame) -> DataFrame:
    """Per customer state and city (exact text): people, orders, revenue and means.

    Rows are first reduced to one per (state, city, order) with partial sums
    and counts, and the order's person (one per order). The per-place result
    then needs a single distinct count (people) instead of two, so Spark plans
    it without duplicating every row for a second distinct aggregate.
    """
    per_order = (
        stg.where("customer_state IS NOT NULL")
        .groupBy("customer_state", "customer_city", "order_id")
        .agg(
            sql("first(customer_unique_id, true)", "_person"),
            *[
                piece
                for column in ("total_item_value", "review_score", "delivery_days")
                for piece in (
                    sql(f"sum({column})", f"_sum_{column}"),
                    sql(f"count({column})", f"_n_{column}"),
                )
            ],
        )
    )

    def mean(column: str, alias: str):
        return sql(f"sum(_sum_{column}) / sum(_n_{column})", alias)

    return per_order.groupBy("customer_state", "customer_city").agg(
        sql("count(DISTINCT _person)", "unique_customers"),
        sql("count(1)", "total_orders"),
        sql("sum(_sum_total_item_value)", "total_revenue"),
        mean("total_item_value", "avg_order_item_value"),
        mean("review_score", "avg_review_score"),
        mean("delivery_days", "avg_delivery_days"),
    )


def dim_seller(stg: DataFrame) -> DataFrame:
    """Per seller and its place: orders, items, price revenue and means."""
    return (
        stg.where("seller_id IS NOT NULL")
        .groupBy("seller_id", "seller_state", "seller_city")
        .agg(
            m.total_orders("total_orders"),
            m.total_order_items("total_order_items"),
            m.total("price", "total_revenue"),
            m.mean("price", "avg_item_price"),
            m.mean("review_score", "avg_review_score"),
            m.mean("delivery_days", "avg_delivery_days"),
        )
    )


def dim_date(stg: DataFrame) -> DataFrame:
    """One row per purchase date that occurs, with its calendar attributes."""
    dates = (
        stg.where("order_purchase_date IS NOT NULL")
        .select(sql("order_purchase_date", "date_key"))
        .distinct()
    )
    return dates.select(
        "date_key",
        sql("year(date_key)", "year"),
        sql("month(date_key)", "month"),
        sql("dayofmonth(date_key)", "day"),
        day_of_week("date_key", "day_of_week"),
        day_name("date_key", "day_name"),
        month_name("date_key", "month_name"),
        year_month("date_key", "year_month"),
        is_weekend("date_key", "is_weekend"),
    )


def agg_monthly_orders(fct: DataFrame) -> DataFrame:
    """Per purchase month, unfiltered: orders, items, revenue, means and on-time counts."""
    return (
        fct.groupBy(
            "order_purchase_year",
            "order_purchase_month",
            year_month("order_purchase_date", "year_month"),
        )
        .agg(
            m.total_orders("total_orders"),
            m.total_order_items("total_order_items"),
            m.total("total_item_value", "total_revenue"),
            m.mean("total_item_value", "avg_order_item_value"),
            m.mean("review_score", "avg_review_score"),
            m.mean("delivery_days", "avg_delivery_days"),
            m.on_time_deliveries("on_time_deliveries"),
            m.on_time_rate("on_time_rate"),
        )
    )


def agg_category_performance(fct: DataFrame) -> DataFrame:
    """Per translated category: orders, items, revenue, means and on-time rate."""
    return (
        fct.where("product_category_name_english IS NOT NULL")
        .groupBy("product_category_name_english")
        .agg(
            m.total_orders("total_orders"),
            m.total_order_items("total_order_items"),
            m.total("total_item_value", "total_revenue"),
            m.mean("total_item_value", "avg_order_item_value"),
            m.mean("review_score", "avg_review_score"),
            m.mean("delivery_days", "avg_delivery_days"),
            m.on_time_rate("on_time_rate"),
        )
    )


def agg_delivery_performance(fct: DataFrame) -> DataFrame:
    """Per customer state over delivered rows: durations, delay, on-time counts, review."""
    return (
        fct.where("customer_state IS NOT NULL AND delivery_days IS NOT NULL")
        .groupBy("customer_state")
        .agg(
            m.total_orders("total_orders"),
            m.mean("delivery_days", "avg_delivery_days"),
            m.mean("estimated_delivery_days", "avg_estimated_delivery_days"),
            sql("avg(`delivery_days` - `estimated_delivery_days`)", "avg_delay_days"),
            m.on_time_deliveries("on_time_deliveries"),
            m.on_time_rate("on_time_rate"),
            m.mean("review_score", "avg_review_score"),
        )
    )


def agg_payment_analysis(fct: DataFrame) -> DataFrame:
    """Per dominant payment type (exact text): orders, items, payment value, review.

    An order's dominant payment repeats on each of its item rows, so it counts
    once per item in the total and the mean.
    """
    return (
        fct.where("payment_type IS NOT NULL")
        .groupBy("payment_type")
        .agg(
            m.total_orders("total_orders"),
            m.total_order_items("total_order_items"),
            m.total("payment_value", "total_payment_value"),
            m.mean("payment_value", "avg_payment_value"),
            m.mean("review_score", "avg_review_score"),
        )
    )


__all__ = [
    "FACT_DEDUP_ORDER",
    "agg_category_performance",
    "agg_delivery_performance",
    "agg_monthly_orders",
    "agg_payment_analysis",
    "dim_customer",
    "dim_date",
    "dim_product",
    "dim_seller",
    "fct_orders",
    "stg_orders",
]


# Reference statements in DuckDB SQL, composed on the enriched rows of
# ``tidemart.plans.enrich.ENRICHED_ROWS_CTE``; used to test the models.
FACT_ROWS_CTE = r""",
fact AS (
    SELECT md5(concat_ws('-',
            coalesce(CAST(order_id AS VARCHAR), '_dbt_utils_surrogate_key_null_'),
            coalesce(CAST(order_item_id AS VARCHAR), '_dbt_utils_surrogate_key_null_')))
            AS order_item_key,
        * EXCLUDE (rn)
    FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id, order_item_id
            ORDER BY order_purchase_timestamp ASC NULLS LAST, product_id ASC NULLS LAST,
                seller_id ASC NULLS LAST, price ASC NULLS LAST, freight_value ASC NULLS LAST) AS rn
        FROM enriched WHERE order_purchase_date IS NOT NULL)
    WHERE rn = 1
)"""


def _with_enriched(body: str, fact: bool = False) -> str:
    from tidemart.plans.enrich import ENRICHED_ROWS_CTE

    return "WITH " + ENRICHED_ROWS_CTE + (FACT_ROWS_CTE if fact else "") + "\n" + body


STG_ORDERS_SQL = _with_enriched("SELECT * FROM enriched")

FCT_ORDERS_SQL = _with_enriched("SELECT * FROM fact", fact=True)

DIM_PRODUCT_SELECT = """SELECT product_category_name_english,
    product_category_name,
    count(DISTINCT order_id)::BIGINT AS total_orders,
    count(*)::BIGINT AS total_order_items,
    sum(price) AS total_revenue,
    avg(price) AS avg_item_price,
    avg(review_score) AS avg_review_score
FROM enriched WHERE product_category_name_english IS NOT NULL
GROUP BY 1, 2"""
DIM_PRODUCT_SQL = _with_enriched(DIM_PRODUCT_SELECT)

DIM_CUSTOMER_SELECT = """SELECT customer_state, customer_city,
    count(DISTINCT customer_unique_id)::BIGINT AS unique_customers,
    count(DISTINCT order_id)::BIGINT AS total_orders,
    sum(total_item_value) AS total_revenue,
    avg(total_item_value) AS avg_order_item_value,
    avg(review_score) AS avg_review_score,
    avg(delivery_days) AS avg_delivery_days
FROM enriched WHERE customer_state IS NOT NULL
GROUP BY 1, 2"""
DIM_CUSTOMER_SQL = _with_enriched(DIM_CUSTOMER_SELECT)

DIM_SELLER_SELECT = """SELECT seller_id, seller_state, seller_city,
    count(DISTINCT order_id)::BIGINT AS total_orders,
    count(*)::BIGINT AS total_order_items,
    sum(price) AS total_revenue,
    avg(price) AS avg_item_price,
    avg(review_score) AS avg_review_score,
    avg(delivery_days) AS avg_delivery_days
FROM enriched WHERE seller_id IS NOT NULL
GROUP BY 1, 2, 3"""
DIM_SELLER_SQL = _with_enriched(DIM_SELLER_SELECT)

DIM_DATE_SELECT = """SELECT date_key,
    CAST(year(date_key) AS INTEGER) AS year,
    CAST(month(date_key) AS INTEGER) AS month,
    CAST(day(date_key) AS INTEGER) AS day,
    CAST(dayofweek(date_key) AS INTEGER) AS day_of_week,
    rpad(strftime(date_key, '%A'), 9, ' ') AS day_name,
    rpad(strftime(date_key, '%B'), 9, ' ') AS month_name,
    strftime(date_key, '%Y-%m') AS year_month,
    dayofweek(date_key) IN (0, 6) AS is_weekend
FROM (SELECT DISTINCT order_purchase_date AS date_key FROM enriched
      WHERE order_purchase_date IS NOT NULL)"""
DIM_DATE_SQL = _with_enriched(DIM_DATE_SELECT)

AGG_MONTHLY_ORDERS_SELECT = """SELECT order_purchase_year, order_purchase_month,
    strftime(order_purchase_date, '%Y-%m') AS year_month,
    count(DISTINCT order_id)::BIGINT AS total_orders,
    count(*)::BIGINT AS total_order_items,
    sum(total_item_value) AS total_revenue,
    avg(total_item_value) AS avg_order_item_value,
    avg(review_score) AS avg_review_score,
    avg(delivery_days) AS avg_delivery_days,
    count_if(is_on_time)::BIGINT AS on_time_deliveries,
    count_if(is_on_time)::DOUBLE / count(DISTINCT order_id) AS on_time_rate
FROM fact GROUP BY 1, 2, 3"""
AGG_MONTHLY_ORDERS_SQL = _with_enriched(AGG_MONTHLY_ORDERS_SELECT, fact=True)

AGG_CATEGORY_PERFORMANCE_SELECT = """SELECT product_category_name_english,
    count(DISTINCT order_id)::BIGINT AS total_orders,
    count(*)::BIGINT AS total_order_items,
    sum(total_item_value) AS total_revenue,
    avg(total_item_value) AS avg_order_item_value,
    avg(review_score) AS avg_review_score,
    avg(delivery_days) AS avg_delivery_days,
    count_if(is_on_time)::DOUBLE / nullif(count(DISTINCT order_id), 0) AS on_time_rate
FROM fact WHERE product_category_name_english IS NOT NULL
GROUP BY 1"""
AGG_CATEGORY_PERFORMANCE_SQL = _with_enriched(AGG_CATEGORY_PERFORMANCE_SELECT, fact=True)

AGG_DELIVERY_PERFORMANCE_SELECT = """SELECT customer_state,
    count(DISTINCT order_id)::BIGINT AS total_orders,
    avg(delivery_days) AS avg_delivery_days,
    avg(estimated_delivery_days) AS avg_estimated_delivery_days,
    avg(delivery_days - estimated_delivery_days) AS avg_delay_days,
    count_if(is_on_time)::BIGINT AS on_time_deliveries,
    count_if(is_on_time)::DOUBLE / nullif(count(DISTINCT order_id), 0) AS on_time_rate,
    avg(review_score) AS avg_review_score
FROM fact WHERE customer_state IS NOT NULL AND delivery_days IS NOT NULL
GROUP BY 1"""
AGG_DELIVERY_PERFORMANCE_SQL = _with_enriched(AGG_DELIVERY_PERFORMANCE_SELECT, fact=True)

AGG_PAYMENT_ANALYSIS_SELECT = """SELECT payment_type,
    count(DISTINCT order_id)::BIGINT AS total_orders,
    count(*)::BIGINT AS total_order_items,
    sum(payment_value) AS total_payment_value,
    avg(payment_value) AS avg_payment_value,
    avg(review_score) AS avg_review_score
FROM fact WHERE payment_type IS NOT NULL
GROUP BY 1"""
AGG_PAYMENT_ANALYSIS_SQL = _with_enriched(AGG_PAYMENT_ANALYSIS_SELECT, fact=True)

# Each model's statement, for composing report statements on top of them.
MODEL_SELECTS: dict[str, tuple[str, bool]] = {
    "dim_product": (DIM_PRODUCT_SELECT, False),
    "dim_customer": (DIM_CUSTOMER_SELECT, False),
    "dim_seller": (DIM_SELLER_SELECT, False),
    "dim_date": (DIM_DATE_SELECT, False),
    "agg_monthly_orders": (AGG_MONTHLY_ORDERS_SELECT, True),
    "agg_category_performance": (AGG_CATEGORY_PERFORMANCE_SELECT, True),
    "agg_delivery_performance": (AGG_DELIVERY_PERFORMANCE_SELECT, True),
    "agg_payment_analysis": (AGG_PAYMENT_ANALYSIS_SELECT, True),
}


def sql_over_models(body: str, *names: str) -> str:
    """A statement whose body can read ``enriched``, ``fact`` and the named models."""
    from tidemart.plans.enrich import ENRICHED_ROWS_CTE

    models_cte = "".join(f",\n{name} AS (\n{MODEL_SELECTS[name][0]}\n)" for name in names)
    return "WITH " + ENRICHED_ROWS_CTE + FACT_ROWS_CTE + models_cte + "\n" + body
