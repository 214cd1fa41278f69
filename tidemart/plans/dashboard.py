"""The data behind the dashboard's tiles, as one long table read from stored marts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemart.functions.columns import quote, sql
from tidemart.plans import reports

MARTS_READ = ("agg_monthly_orders", "agg_category_performance", "agg_delivery_performance", "agg_payment_analysis")


def _tile(name: str, report: DataFrame, label: str | None) -> DataFrame:
    """One report as ``report, position, label, measure, value``, positions following its row order."""
    measures = [column for column in report.columns if column != label]
    in_order = report.select("*", F.monotonically_increasing_id().alias("_order"))
    return in_order.select(
        sql(f"'{name}'", "report"),
        sql("row_number() OVER (ORDER BY _order)", "position"),
        sql(quote(label) if label else "'all'", "label"),
        *[sql(f"CAST({quote(column)} AS DOUBLE)", column) for column in measures],
    ).unpivot(["report", "position", "label"], measures, "measure", "value")


def dashboard_tiles(marts: dict[str, DataFrame]) -> DataFrame:
    """Every report over ``marts`` (see ``MARTS_READ``): one row per report row and measure.

    Reports have one row per month, category, state or payment type, so numbering
    the rows of one report in a single task stays small at any number of orders.
    """
    monthly, category, delivery, payment = (marts[name] for name in MARTS_READ)
    tiles = [
        _tile("kpi_summary", reports.kpi_summary(monthly, delivery), None),
        _tile("monthly_trend", reports.monthly_trend(monthly), "year_month"),
        _tile("top_categories", reports.top_categories(category), "product_category_name_english"),
        _tile("state_on_time_ranking", reports.state_on_time_ranking(delivery), "customer_state"),
        _tile("delivery_vs_review", reports.delivery_vs_review(delivery), "customer_state"),
        _tile("payment_share", reports.payment_share(payment), "payment_type"),
        _tile("payment_value_by_type", reports.payment_value_by_type(payment), "payment_type"),
        _tile("monthly_on_time_trend", reports.monthly_on_time_trend(monthly), "year_month"),
        _tile("category_deep_dive", reports.category_deep_dive(category), "product_category_name_english"),
    ]
    return reduce(DataFrame.unionByName, tiles)
