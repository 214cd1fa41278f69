"""Parsing exported order times and measuring delivery durations.

Order times arrive as text ``yyyy-MM-dd HH:mm:ss`` with no time zone. They are
parsed to ``timestamp_ntz`` so that the session time zone never shifts them, and
durations are wall-clock differences: a daylight-saving change between purchase
and delivery does not add or remove an hour.
"""

from __future__ import annotations

from pyspark.sql import Column

from tidemart.functions.columns import quote, sql

# The only accepted layout of an exported order time: yyyy-MM-dd HH:mm:ss.
ORDER_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"

SECONDS_PER_DAY = 86400


def parse_order_time_sql(name: str) -> str:
    # The length check also rejects a trailing line break, which a regular
    # expression's end anchor would let through.
    c = quote(name)
    return (
        f"CASE WHEN length({c}) = 19 AND {c} RLIKE '{ORDER_TIME_PATTERN}' "
        f"THEN try_cast({c} AS TIMESTAMP_NTZ) END"
    )


def parse_order_time(name: str, alias: str | None = None) -> Column:
    """Text ``yyyy-MM-dd HH:mm:ss`` to ``timestamp_ntz``; anything else is NULL.

    The layout check rejects other shapes (a date alone, a ``T`` separator,
    blanks around the value, ``31/12/2017 10:00``); the cast then rejects
    impossible calendar values such as month 13 or 30 February. Neither step
    raises, so junk input becomes NULL instead of failing the job.
    """
    return sql(parse_order_time_sql(name), alias)


def wallclock_seconds_sql(name: str) -> str:
    """Seconds since 1970-01-01 00:00:00 of a ``timestamp_ntz``, read as wall-clock time.

    Whole days come from the calendar date and the rest from the time of day, so
    no time zone takes part.
    """
    c = quote(name)
    return (
        f"(CAST(datediff(to_date({c}), DATE'1970-01-01') AS BIGINT) * {SECONDS_PER_DAY}"
        f" + hour({c}) * 3600 + minute({c}) * 60 + second({c}))"
    )


def wallclock_seconds(name: str, alias: str | None = None) -> Column:
    return sql(wallclock_seconds_sql(name), alias)


def days_between_sql(start: str, end: str) -> str:
    return (
        f"(CAST({wallclock_seconds_sql(end)} - {wallclock_seconds_sql(start)} AS DOUBLE)"
        f" / {SECONDS_PER_DAY}D)"
    )


def days_between(start: str, end: str, alias: str | None = None) -> Column:
    """Elapsed whole seconds from ``start`` to ``end`` divided by 86400.

    NULL when either side is NULL; negative when ``end`` is before ``start``.
    """
    return sql(days_between_sql(start, end), alias)


def on_time_sql(delivered: str, estimated: str) -> str:
    return f"coalesce({quote(delivered)} <= {quote(estimated)}, false)"


def on_time(delivered: str, estimated: str, alias: str | None = None) -> Column:
    """True when delivery is at or before the estimate; false otherwise, also for NULLs."""
    return sql(on_time_sql(delivered, estimated), alias)
