"""Dashboard report queries over the marts.

Marts are small (one row per month, state, category or payment type), so these
queries only select, rank and order. Ordering is part of each report's result;
stored marts carry no order of their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemart.functions.columns import sql

TOP_K = 20


def kpi_summary(monthly: DataFrame, delivery: DataFrame) -> DataFrame:
    """One row of headline figures.

    ``total_orders`` and ``total_revenue`` add up the monthly mart;
    ``avg_item_value`` is the unweighted mean of the monthly
    ``avg_order_item_value``; ``avg_delivery_days`` and ``on_time_rate_pct``
    are unweighted means over states of the delivery mart (the latter times
    100). Means are of group values and skip NULL groups.

    Both marts are stacked into one frame and reduced by a single global
    aggregate, so no join is needed to put the figures side by side.
    """
    stacked = monthly.select(
        sql("CAST(total_orders AS BIGINT)", "total_orders"),
        "total_revenue",
        sql("avg_order_item_value", "avg_item_value"),
        sql("CAST(NULL AS DOUBLE)", "avg_delivery_days"),
        sql("CAST(NULL AS DOUBLE)", "on_time_rate"),
    ).unionByName(
        delivery.select(
            sql("CAST(NULL AS BIGINT)", "total_orders"),
            sql("CAST(NULL AS DOUBLE)", "total_revenue"),
            sql("CAST(NULL AS DOUBLE)", "avg_item_value"),
            "avg_delivery_days",
            "on_time_rate",
        )
    )
    return stacked.agg(
        sql("CAST(sum(total_orders) AS BIGINT)", "total_orders"),
        sql("sum(total_revenue)", "total_revenue"),
        sql("avg(avg_item_value)", "avg_item_value"),
        sql("avg(avg_delivery_days)", "avg_delivery_days"),
        sql("avg(on_time_rate) * 100.0D", "on_time_rate_pct"),
    )


def monthly_trend(monthly: DataFrame) -> DataFrame:
    """Orders and revenue per month, oldest first."""
    return monthly.select("year_month", "total_orders", "total_revenue").orderBy("year_month")


def _top_revenue_categories(category: DataFrame, k: int) -> DataFrame:
    """The ``k`` categories with the highest revenue (NULL first, ties by name)."""
    return category.orderBy(
        F.desc_nulls_first("total_revenue"), F.asc_nulls_last("product_category_name_english")
    ).limit(k)


def top_categories(category: DataFrame, k: int = TOP_K) -> DataFrame:
    """The top ``k`` categories by revenue with their review score, in the opposite order of the deep dive."""
    return (
        _top_revenue_categories(category, k)
        .select("product_category_name_english", "total_revenue", "avg_review_score")
        .orderBy(F.asc_nulls_last("total_revenue"), F.desc("product_category_name_english"))
    )


def category_deep_dive(category: DataFrame, k: int = TOP_K) -> DataFrame:
    """Orders, revenue and review of the same top ``k`` categories, revenue descending."""
    return (
        _top_revenue_categories(category, k)
        .select("product_category_name_english", "total_orders", "total_revenue", "avg_review_score")
        .orderBy(F.desc_nulls_first("total_revenue"), "product_category_name_english")
    )


def state_on_time_ranking(delivery: DataFrame) -> DataFrame:
    """States by on-time rate, best first, NULL rates last, ties by state."""
    return delivery.select("customer_state", "on_time_rate").orderBy(
        F.desc_nulls_last("on_time_rate"), F.asc_nulls_last("customer_state")
    )


def delivery_vs_review(delivery: DataFrame) -> DataFrame:
    """Delivery days, review, orders and on-time rate per state, busiest first."""
    return delivery.select(
        "customer_state", "avg_delivery_days", "avg_review_score", "total_orders", "on_time_rate"
    ).orderBy(F.desc_nulls_last("total_orders"), F.asc_nulls_last("customer_state"))


def share_of_total(df: DataFrame, count_column: str, share_column: str) -> DataFrame:
    """Add ``count / sum(count)`` over all rows.

    The total is a scalar subquery: Spark computes the one-row sum first (with a
    map-side partial sum) and hands it to every task as a value, so the rows are
    never gathered into one partition or joined to anything.
    """
    total = df.select(F.sum(count_column)).scalar()
    share = F.try_divide(F.col(count_column).cast("double"), total.cast("double"))
    return df.select("*", share.alias(share_column))


def payment_share(payment: DataFrame) -> DataFrame:
    """Each payment type's share of orders, in the order of ``payment_value_by_type``; shares add up to 1."""
    largest_first = payment.orderBy(F.desc_nulls_first("total_payment_value"), F.asc_nulls_last("payment_type"))
    return share_of_total(
        largest_first.select("payment_type", "total_orders"), "total_orders", "order_share"
    )


def payment_value_by_type(payment: DataFrame) -> DataFrame:
    """Mean payment and review per type, largest total value first (NULL first)."""
    return payment.select(
        "payment_type", "avg_payment_value", "avg_review_score", "total_payment_value"
    ).orderBy(F.desc_nulls_first("total_payment_value"), F.asc_nulls_last("payment_type"))


def monthly_on_time_trend(monthly: DataFrame) -> DataFrame:
    """On-time rate per month, oldest first; the rate may exceed 1."""
    return monthly.select("year_month", "on_time_rate").orderBy("year_month")


# Reference statements in DuckDB SQL over the raw tables, used to test the
# reports; each builds the marts it reads with ``sql_over_models``.
def _sql(body: str, *marts: str) -> str:
    from tidemart.plans.models import sql_over_models

    return sql_over_models(body, *marts)


KPI_SUMMARY_SQL = _sql(
    """SELECT (SELECT sum(total_orders) FROM agg_monthly_orders)::BIGINT AS total_orders,
    (SELECT sum(total_revenue) FROM agg_monthly_orders) AS total_revenue,
    (SELECT avg(avg_order_item_value) FROM agg_monthly_orders) AS avg_item_value,
    (SELECT avg(avg_delivery_days) FROM agg_delivery_performance) AS avg_delivery_days,
    (SELECT avg(on_time_rate) FROM agg_delivery_performance) * 100 AS on_time_rate_pct""",
    "agg_monthly_orders",
    "agg_delivery_performance",
)

MONTHLY_TREND_SQL = _sql(
    "SELECT year_month, total_orders, total_revenue FROM agg_monthly_orders ORDER BY year_month",
    "agg_monthly_orders",
)

_TOP_CATEGORIES = """(SELECT * FROM agg_category_performance
    ORDER BY total_revenue DESC NULLS FIRST, product_category_name_english ASC NULLS LAST
    LIMIT 20)"""

TOP_CATEGORIES_SQL = _sql(
    f"""SELECT product_category_name_english, total_revenue, avg_review_score
FROM {_TOP_CATEGORIES} ORDER BY total_revenue ASC NULLS LAST, product_category_name_english DESC""",
    "agg_category_performance",
)

CATEGORY_DEEP_DIVE_SQL = _sql(
    f"""SELECT product_category_name_english, total_orders, total_revenue, avg_review_score
FROM {_TOP_CATEGORIES} ORDER BY total_revenue DESC NULLS FIRST, product_category_name_english""",
    "agg_category_performance",
)

STATE_ON_TIME_RANKING_SQL = _sql(
    """SELECT customer_state, on_time_rate FROM agg_delivery_performance
ORDER BY on_time_rate DESC NULLS LAST, customer_state""",
    "agg_delivery_performance",
)

DELIVERY_VS_REVIEW_SQL = _sql(
    """SELECT customer_state, avg_delivery_days, avg_review_score, total_orders, on_time_rate
FROM agg_delivery_performance ORDER BY total_orders DESC, customer_state""",
    "agg_delivery_performance",
)

PAYMENT_SHARE_SQL = _sql(
    """SELECT payment_type, total_orders,
    total_orders::DOUBLE / nullif(sum(total_orders) OVER (), 0) AS order_share
FROM agg_payment_analysis""",
    "agg_payment_analysis",
)

PAYMENT_VALUE_BY_TYPE_SQL = _sql(
    """SELECT payment_type, avg_payment_value, avg_review_score, total_payment_value
FROM agg_payment_analysis ORDER BY total_payment_value DESC NULLS FIRST, payment_type""",
    "agg_payment_analysis",
)

MONTHLY_ON_TIME_TREND_SQL = _sql(
    "SELECT year_month, on_time_rate FROM agg_monthly_orders ORDER BY year_month",
    "agg_monthly_orders",
)
