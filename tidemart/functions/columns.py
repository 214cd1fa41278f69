"""Small helpers shared by the column functions.

Column functions in this package take column *names* and build one SQL
expression each, handed to Spark as a single ``F.expr``. The result is the
same Catalyst expression tree as the equivalent chain of ``F.*`` calls, but it
is created in one call from Python to the JVM instead of dozens, which keeps
plan construction fast for wide, many-join plans.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def quote(name: str) -> str:
    """A column name as a back-quoted SQL identifier (nested fields keep their dots)."""
    return ".".join(f"`{part}`" for part in name.split("."))


def sql(expression: str, alias: str | None = None) -> Column:
    """One Column from SQL text, optionally named."""
    return F.expr(f"{expression} AS {quote(alias)}" if alias else expression)


def null_safe_ratio_sql(numerator: str, denominator: str) -> str:
    """SQL text of ``numerator / denominator`` as a double, NULL when the divisor is 0 or NULL."""
    return f"try_divide(CAST({numerator} AS DOUBLE), CAST({denominator} AS DOUBLE))"


def null_safe_ratio(numerator: str, denominator: str, alias: str | None = None) -> Column:
    """``numerator / denominator`` (SQL text of each) as a double; NULL for a 0 or NULL divisor."""
    return sql(null_safe_ratio_sql(numerator, denominator), alias)
