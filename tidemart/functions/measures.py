"""Aggregate measures shared by the dimensions and marts.

Each measure is defined once here. Sums and means skip NULLs and are NULL when
no value remains, as SQL aggregates do.

``on_time_rate`` keeps the historical definition: on-time item rows divided by
distinct orders. An order with three on-time items counts three times in the
numerator and once in the denominator, so the rate can exceed 1; it is not
clamped. ``seller_on_time_performance`` reports the per-order share instead.
"""

from __future__ import annotations

from pyspark.sql import Column

from tidemart.functions.columns import null_safe_ratio_sql, quote, sql

TOTAL_ORDERS = "count(DISTINCT `order_id`)"
TOTAL_ORDER_ITEMS = "count(1)"
ON_TIME_DELIVERIES = "count_if(`is_on_time`)"
ON_TIME_RATE = null_safe_ratio_sql(ON_TIME_DELIVERIES, TOTAL_ORDERS)


def total_orders(alias: str = "total_orders") -> Column:
    """Distinct orders."""
    return sql(TOTAL_ORDERS, alias)


def total_order_items(alias: str = "total_order_items") -> Column:
    """Rows, including the one row of an order without items."""
    return sql(TOTAL_ORDER_ITEMS, alias)


def on_time_deliveries(alias: str = "on_time_deliveries") -> Column:
    """Item rows flagged on time."""
    return sql(ON_TIME_DELIVERIES, alias)


def on_time_rate(alias: str = "on_time_rate") -> Column:
    """On-time item rows over distinct orders; NULL when there are no orders."""
    return sql(ON_TIME_RATE, alias)


def mean(name: str, alias: str) -> Column:
    return sql(f"avg({quote(name)})", alias)


def total(name: str, alias: str) -> Column:
    return sql(f"sum({quote(name)})", alias)
