"""Row-level contract of the warehouse table and the raw orders.

* ``contract_violations`` lists enriched rows that the warehouse table would
  reject: a missing purchase date, or a text longer than its column allows.
* ``quarantine_invalid_orders`` lists raw orders whose purchase time is
  missing or unreadable - exactly the rows the enrichment drops.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tidemart.functions.columns import quote, sql
from tidemart.functions.timestamps import parse_order_time_sql
from tidemart.schemas import WAREHOUSE_VARCHAR_LIMITS


def _rule_checks() -> list[tuple[str, str]]:
    """(rule name, SQL condition that is true when a row breaks the rule)."""
    checks = [("null_purchase_date", "order_purchase_date IS NULL")]
    for column, limit in WAREHOUSE_VARCHAR_LIMITS.items():
        checks.append((f"too_long:{column}", f"coalesce(length({quote(column)}) > {limit}, false)"))
    return checks


def contract_violations(enriched: DataFrame) -> DataFrame:
    """One row per (input row, broken rule): ``order_id, order_item_id, rule``.

    Lengths count characters, not bytes. A repeated input row is reported as
    often as it occurs. All rules are evaluated in one pass with an array of
    rule names that is exploded, so the input is scanned once.
    """
    names = ", ".join(f"CASE WHEN {cond} THEN '{name}' END" for name, cond in _rule_checks())
    broken = sql(f"explode(filter(array({names}), r -> r IS NOT NULL))", "rule")
    return enriched.select("order_id", "order_item_id", broken)


def contract_violation_count(enriched: DataFrame) -> int:
    """Number of (row, rule) violations, as one global aggregate."""
    total = " + ".join(f"count_if({cond})" for _, cond in _rule_checks())
    return int(enriched.agg(sql(total, "n")).first()["n"])


def quarantine_invalid_orders(shop_orders: DataFrame) -> DataFrame:
    """Raw orders whose purchase time is NULL (``missing``) or unreadable (``unparseable``).

    ``order_id``, ``order_status`` and the raw purchase text are copied
    unchanged; exact repeats appear as often as they occur.
    """
    reason = sql(
        "CASE WHEN order_purchase_timestamp IS NULL THEN 'missing' "
        f"WHEN {parse_order_time_sql('order_purchase_timestamp')} IS NULL THEN 'unparseable' END",
        "reason",
    )
    return shop_orders.select(
        "order_id", "order_status", "order_purchase_timestamp", reason
    ).where("reason IS NOT NULL")


def _violation_sql() -> str:
    rules = [("null_purchase_date", "order_purchase_date IS NULL")] + [
        (f"too_long:{column}", f"length({column}) > {limit}")
        for column, limit in WAREHOUSE_VARCHAR_LIMITS.items()
    ]
    from tidemart.plans.enrich import ENRICHED_ROWS_CTE

    body = "\nUNION ALL\n".join(
        f"SELECT order_id, order_item_id, '{name}' AS rule FROM enriched WHERE {cond}"
        for name, cond in rules
    )
    return "WITH " + ENRICHED_ROWS_CTE + "\n" + body


# Reference statements in DuckDB SQL over the raw tables, used in tests.
ENFORCE_LOAD_CONTRACT_SQL = _violation_sql()

QUARANTINE_INVALID_ORDERS_SQL = r"""SELECT order_id, order_status, order_purchase_timestamp,
    CASE WHEN order_purchase_timestamp IS NULL THEN 'missing' ELSE 'unparseable' END AS reason
FROM shop_orders
WHERE order_purchase_timestamp IS NULL
    OR NOT regexp_full_match(order_purchase_timestamp,
        '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
    OR try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') IS NULL"""
