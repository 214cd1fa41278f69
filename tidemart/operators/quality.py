"""Declarative data-quality checks and the check suite of the warehouse models.

Three kinds of check, with SQL NULL semantics:

* ``not_null``   - failures are rows where the column is NULL;
* ``unique``     - failures are non-NULL values that occur more than once;
* ``expression`` - failures are rows where the predicate is false (NULL passes).

A failing check reports its severity (``error`` or ``warn``) as status; a passing
one reports ``pass``. All ``not_null`` and ``expression`` checks of one model are
evaluated together in a single aggregate, so each model is scanned once for
them; each ``unique`` check is one grouped count.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame

from tidemart.functions.columns import quote, sql

ERROR = "error"
WARN = "warn"


@dataclass(frozen=True)
class Check:
    model: str
    check_name: str
    target: str
    severity: str = ERROR


def not_null(model: str, column: str, severity: str = ERROR) -> Check:
    return Check(model, "not_null", column, severity)


def unique(model: str, column: str, severity: str = ERROR) -> Check:
    return Check(model, "unique", column, severity)


def expression(model: str, predicate: str, severity: str = ERROR) -> Check:
    return Check(model, "expression", predicate, severity)


# The checks declared on the warehouse models.
MODEL_CHECKS: tuple[Check, ...] = (
    not_null("stg_orders", "order_id"),
    not_null("stg_orders", "order_purchase_date"),
    not_null("stg_orders", "customer_state"),
    not_null("stg_orders", "total_item_value", WARN),
    unique("fct_orders", "order_item_key"),
    not_null("fct_orders", "order_item_key"),
    not_null("fct_orders", "order_purchase_date"),
    not_null("fct_orders", "customer_state"),
    not_null("fct_orders", "total_item_value", WARN),
    expression("fct_orders", "price >= 0", WARN),
    expression("fct_orders", "total_item_value >= 0", WARN),
    not_null("dim_product", "product_category_name_english"),
    unique("dim_product", "product_category_name_english"),
    not_null("dim_customer", "customer_state"),
    not_null("dim_seller", "seller_id"),
    unique("dim_seller", "seller_id"),
    not_null("dim_date", "date_key"),
    unique("dim_date", "date_key"),
    not_null("agg_monthly_orders", "year_month"),
    unique("agg_monthly_orders", "year_month"),
    not_null("agg_monthly_orders", "total_orders"),
    not_null("agg_category_performance", "product_category_name_english"),
    unique("agg_category_performance", "product_category_name_english"),
    not_null("agg_delivery_performance", "customer_state"),
    unique("agg_delivery_performance", "customer_state"),
    not_null("agg_payment_analysis", "payment_type"),
    unique("agg_payment_analysis", "payment_type"),
)


def _failure_condition(check: Check) -> str:
    """SQL text that is true for a failing row."""
    if check.check_name == "not_null":
        return f"{quote(check.target)} IS NULL"
    if check.check_name == "expression":
        return f"NOT ({check.target})"
    raise ValueError(f"no row condition for {check.check_name}")


def _literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _report_rows(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Turn a one-row frame of failure counts ``_f0.._fn`` into one report row per check."""
    entries = ", ".join(
        f"{_literal(c.model)}, {_literal(c.check_name)}, {_literal(c.target)}, "
        f"{_literal(c.severity)}, CAST(_f{i} AS BIGINT)"
        for i, c in enumerate(checks)
    )
    return df.selectExpr(
        f"stack({len(checks)}, {entries}) AS (model, check_name, target, severity, failures)"
    )


def _row_checks(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    counts = [sql(f"count_if({_failure_condition(c)})", f"_f{i}") for i, c in enumerate(checks)]
    return _report_rows(df.agg(*counts), checks)


def _unique_check(df: DataFrame, check: Check) -> DataFrame:
    column = quote(check.target)
    repeated = (
        df.where(f"{column} IS NOT NULL")
        .groupBy(check.target)
        .agg(sql("count(1)", "_n"))
        .where("_n > 1")
    )
    return _report_rows(repeated.agg(sql("count(1)", "_f0")), [check])


def run_checks(models: Mapping[str, DataFrame], checks: Iterable[Check] = MODEL_CHECKS) -> DataFrame:
    """``model, check_name, target, severity, failures, status``: one row per check."""
    checks = list(checks)
    parts: list[DataFrame] = []
    for model in dict.fromkeys(c.model for c in checks):
        df = models[model]
        row_checks = [c for c in checks if c.model == model and c.check_name != "unique"]
        if row_checks:
            parts.append(_row_checks(df, row_checks))
        parts.extend(
            _unique_check(df, c) for c in checks if c.model == model and c.check_name == "unique"
        )
    report = reduce(DataFrame.unionByName, parts)
    return report.select(
        "*", sql("CASE WHEN failures = 0 THEN 'pass' ELSE severity END", "status")
    )


class QualityGateFailed(RuntimeError):
    """A check of severity ``error`` failed."""


def failing_errors(report_rows: Iterable) -> list:
    """Report rows (collected, one per check) whose status is ``error``."""
    return [r for r in report_rows if r["status"] == ERROR]


def _check_sql(check: Check) -> str:
    head = (
        f"SELECT '{check.model}' AS model, '{check.check_name}' AS check_name, "
        f"'{check.target}' AS target, '{check.severity}' AS severity, "
    )
    if check.check_name == "not_null":
        failures = f"(SELECT count(*) FROM {check.model} WHERE {check.target} IS NULL)"
    elif check.check_name == "unique":
        failures = (
            f"(SELECT count(*) FROM (SELECT {check.target} FROM {check.model} "
            f"WHERE {check.target} IS NOT NULL GROUP BY 1 HAVING count(*) > 1))"
        )
    else:
        failures = f"(SELECT count_if(NOT ({check.target})) FROM {check.model})"
    status = f"CASE WHEN {failures} = 0 THEN 'pass' ELSE '{check.severity}' END AS status"
    return f"{head}{failures}::BIGINT AS failures, {status}"


def _suite_sql() -> str:
    from tidemart.plans.models import sql_over_models

    body = "\nUNION ALL\n".join(_check_sql(c) for c in MODEL_CHECKS)
    stg_and_fact = "stg_orders AS (SELECT * FROM enriched), fct_orders AS (SELECT * FROM fact)"
    statement = sql_over_models(
        body,
        "dim_product",
        "dim_customer",
        "dim_seller",
        "dim_date",
        "agg_monthly_orders",
        "agg_category_performance",
        "agg_delivery_performance",
        "agg_payment_analysis",
    )
    return statement.replace("\nSELECT '", ",\n" + stg_and_fact + "\nSELECT '", 1)


# Reference statement of the check report in DuckDB SQL over the raw tables.
RUN_QUALITY_CHECKS_SQL = _suite_sql()
