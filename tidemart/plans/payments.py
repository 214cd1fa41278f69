"""Reconciliation of what orders cost with what was paid."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tidemart.functions.columns import sql
from tidemart.operators.topn import asc, first_per_key


def reconcile_order_payments(order_items: DataFrame, order_payments: DataFrame) -> DataFrame:
    """Orders whose payments differ from the price and freight of their items by a cent or more.

    Repeated items and payments count once. Unknown amounts add nothing, and an
    order without items or without payments has 0 there. Both sides are stacked
    and summed in one aggregation, so no join is needed and an order with very
    many rows is summed in part before the shuffle.
    """
    items = first_per_key(
        order_items,
        keys=["order_id", "order_item_id"],
        order=[asc("product_id"), asc("seller_id"), asc("price"), asc("freight_value")],
    )
    payments = first_per_key(order_payments, keys=["order_id", "payment_sequential"], order=[asc("payment_value")])
    amounts = items.select("order_id", sql("price + freight_value", "_item"), sql("0D", "_paid")).unionByName(
        payments.select("order_id", sql("0D", "_item"), sql("payment_value", "_paid"))
    )
    return (
        amounts.groupBy("order_id")
        .agg(sql("coalesce(sum(_item), 0D)", "_item"), sql("coalesce(sum(_paid), 0D)", "_paid"))
        .select(
            "order_id",
            sql("round(_item, 2)", "item_value"),
            sql("round(_paid, 2)", "paid_value"),
            sql("round(_paid - _item, 2)", "difference"),
        )
        .where("difference <> 0")
    )


# Reference statement in DuckDB SQL over the raw tables.
RECONCILE_ORDER_PAYMENTS_SQL = """WITH item_values AS (
    SELECT order_id, coalesce(sum(price + freight_value), 0) AS item_value
    FROM (SELECT DISTINCT ON (order_id, order_item_id) * FROM order_items
        ORDER BY order_id, order_item_id, product_id NULLS LAST, seller_id NULLS LAST, price NULLS LAST,
            freight_value NULLS LAST) GROUP BY 1
), paid_values AS (
    SELECT order_id, coalesce(sum(payment_value), 0) AS paid_value
    FROM (SELECT DISTINCT ON (order_id, payment_sequential) * FROM order_payments) GROUP BY 1
)
SELECT order_id, round(coalesce(item_value, 0), 2) AS item_value, round(coalesce(paid_value, 0), 2) AS paid_value,
    round(coalesce(paid_value, 0) - coalesce(item_value, 0), 2) AS difference
FROM item_values FULL JOIN paid_values USING (order_id)
WHERE round(coalesce(paid_value, 0) - coalesce(item_value, 0), 2) <> 0"""
