"""Calendar attributes of a date, as the date dimension and the marts label them."""

from __future__ import annotations

from pyspark.sql import Column

from tidemart.functions.columns import quote, sql

# English day and month names are padded on the right to this width, the
# length of the longest name ("Wednesday", "September").
NAME_WIDTH = 9


def year_month_sql(name: str) -> str:
    return f"date_format({quote(name)}, 'yyyy-MM')"


def year_month(name: str, alias: str | None = None) -> Column:
    """Label such as ``2017-10``."""
    return sql(year_month_sql(name), alias)


def day_of_week(name: str, alias: str | None = None) -> Column:
    """0 for Sunday up to 6 for Saturday."""
    return sql(f"dayofweek({quote(name)}) - 1", alias)


def day_name(name: str, alias: str | None = None) -> Column:
    """English day name, capitalised and blank-padded to 9 characters."""
    return sql(f"rpad(date_format({quote(name)}, 'EEEE'), {NAME_WIDTH}, ' ')", alias)


def month_name(name: str, alias: str | None = None) -> Column:
    """English month name, capitalised and blank-padded to 9 characters."""
    return sql(f"rpad(date_format({quote(name)}, 'MMMM'), {NAME_WIDTH}, ' ')", alias)


def is_weekend(name: str, alias: str | None = None) -> Column:
    """True on Saturday and Sunday."""
    return sql(f"dayofweek({quote(name)}) IN (1, 7)", alias)
