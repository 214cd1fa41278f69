"""Revenue of the next months per translated category.

A single category's months are noisy, the shop's total is much less so. The
forecast is therefore made from the top: the recent level of all revenue, shared
out by what each category contributed over a year.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemart.functions.columns import sql

MONTHS_AHEAD = 3
LEVEL_MONTHS = 3
SHARE_MONTHS = 12


def monthly_category_revenue(fct: DataFrame) -> DataFrame:
    """``category, month, revenue, full_until``: months are counted from year 0, the last full one is the same in all rows."""
    known = fct.where("product_category_name_english IS NOT NULL AND order_purchase_date IS NOT NULL")
    month = "order_purchase_year * 12 + order_purchase_month - 1"
    monthly = known.groupBy(sql("product_category_name_english", "category"), sql(month, "month")).agg(
        sql("coalesce(sum(total_item_value), 0D)", "revenue"), sql("max(order_purchase_date)", "_latest")
    )
    latest = monthly.select(F.max("_latest")).scalar()
    next_day = F.date_add(latest, 1)
    return monthly.select("category", "month", "revenue", (F.year(next_day) * 12 + F.month(next_day) - 2).alias("full_until"))


def revenue_forecast(monthly: DataFrame, held_out: int = 0) -> DataFrame:
    """``category, month, forecast`` of the three months after the last full one.

    With ``held_out`` the last full months are hidden, to be compared with the
    forecast. Categories without revenue in the last year are forecast at 0.
    """
    until = f"full_until - {held_out}"
    known = monthly.where(f"month <= {until}")
    recent = known.where(f"month > {until} - {LEVEL_MONTHS}")
    level = recent.select(F.sum("revenue") / F.greatest(F.lit(1), F.countDistinct("month"))).scalar()
    year = f"month BETWEEN {until} - {SHARE_MONTHS - 1} AND {until}"
    total = monthly.where(year).select(F.sum(F.greatest("revenue", F.lit(0.0)))).scalar()
    own = monthly.groupBy("category", "full_until").agg(
        sql(f"coalesce(sum(greatest(revenue, 0D)) FILTER (WHERE {year}), 0D)", "_own")
    )
    forecast = F.coalesce(F.greatest(F.try_divide(F.col("_own"), total) * level, F.lit(0.0)), F.lit(0.0))
    ahead = sql(f"explode(sequence({until} + 1, {until} + {MONTHS_AHEAD}))", "month")
    return own.select("category", forecast.alias("forecast"), ahead)


def forecast_errors(monthly: DataFrame) -> DataFrame:
    """One row: summed absolute errors over the last three full months, of the forecast and of repeating the month before."""
    forecast = revenue_forecast(monthly, held_out=MONTHS_AHEAD)
    before = monthly.where(f"month = full_until - {MONTHS_AHEAD}").select("category", sql("revenue", "_before"))
    actual = monthly.select("category", "month", "revenue")
    compared = forecast.join(actual, ["category", "month"], "left").join(before, "category", "left").fillna(0.0)
    return compared.agg(
        sql("sum(abs(revenue - forecast))", "forecast_error"), sql("sum(abs(revenue - _before))", "repeat_error")
    )


def named_months(forecast: DataFrame) -> DataFrame:
    """``product_category_name_english, year_month, forecast_revenue`` of a forecast."""
    year_month = "format_string('%04d-%02d', month div 12, month % 12 + 1)"
    return forecast.select(
        sql("category", "product_category_name_english"), sql(year_month, "year_month"), sql("forecast", "forecast_revenue")
    )
