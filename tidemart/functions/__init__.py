"""Column expressions built from Spark's built-in functions only.

Each function takes column names and returns one Column built from a single SQL
expression (see :mod:`tidemart.functions.columns`).
"""

from tidemart.functions.calendar import day_name, day_of_week, is_weekend, month_name, year_month
from tidemart.functions.columns import null_safe_ratio, quote, sql
from tidemart.functions.keys import surrogate_key
from tidemart.functions.timestamps import days_between, on_time, parse_order_time, wallclock_seconds

__all__ = [
    "day_name",
    "day_of_week",
    "days_between",
    "is_weekend",
    "month_name",
    "null_safe_ratio",
    "on_time",
    "parse_order_time",
    "quote",
    "sql",
    "surrogate_key",
    "wallclock_seconds",
    "year_month",
]
