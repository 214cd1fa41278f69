"""Raw-data audits: column profiles, exact repeated rows and references to missing rows.

The row audits first reduce a table to one row per distinct value (all columns,
or the reference column) with a count. That reduction runs map-side before the
shuffle, so a value repeated millions of times - a hot seller, a flood of copies
of one order - travels as a single counted row.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame

from tidemart.functions.columns import quote, sql


def repeated_rows(name: str, table: DataFrame) -> DataFrame:
    """``source_table, total_rows, distinct_rows, repeated_rows`` for one table.

    Rows equal in every column count as one; NULL equals NULL and text is
    compared exactly, as ``GROUP BY`` does.
    """
    per_row = table.groupBy(*table.columns).agg(sql("count(1)", "_copies"))
    return per_row.agg(
        sql("CAST(coalesce(sum(_copies), 0) AS BIGINT)", "total_rows"),
        sql("CAST(count(1) AS BIGINT)", "distinct_rows"),
    ).select(
        sql(f"'{name}'", "source_table"),
        "total_rows",
        "distinct_rows",
        sql("total_rows - distinct_rows", "repeated_rows"),
    )


def duplicate_rows_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per table with total, distinct and repeated row counts."""
    parts = [repeated_rows(name, df) for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)


def column_profile(name: str, table: DataFrame) -> DataFrame:
    """``source_table, column_name, row_count, filled_values, distinct_values`` per column of a table.

    Filled values are neither NULL nor empty text; text is compared exactly.
    Values are counted per column and value in every task before the shuffle. An
    empty table has no values to count and still gets a row of zeros per column.
    """
    columns = ", ".join(f"'{column}', CAST({quote(column)} AS STRING)" for column in table.columns)
    values = table.select(sql(f"stack({len(table.columns)}, {columns}) AS (column_name, value)"))
    counted = values.groupBy("column_name", "value").agg(sql("count(1)", "n"))
    profile = counted.groupBy("column_name").agg(
        sql("sum(n)", "row_count"),
        sql("coalesce(sum(CASE WHEN value <> '' THEN n END), 0)", "filled_values"),
        sql("count_if(value <> '')", "distinct_values"),
    )
    names = ", ".join(f"'{column}'" for column in table.columns)
    every_column = table.sparkSession.range(1).select(sql(f"explode(array({names}))", "column_name"))
    counts = [sql(f"coalesce({c}, 0)", c) for c in ("row_count", "filled_values", "distinct_values")]
    return every_column.join(profile, "column_name", "left").select(
        sql(f"'{name}'", "source_table"), "column_name", *counts
    )


def column_profiles(tables: Mapping[str, DataFrame]) -> DataFrame:
    """The ``column_profile`` of every table."""
    return reduce(DataFrame.unionByName, [column_profile(name, df) for name, df in tables.items()])


@dataclass(frozen=True)
class Reference:
    """``child.column`` is expected to match a row of ``parent.parent_column``."""

    child: str
    column: str
    parent: str
    parent_column: str

    @property
    def name(self) -> str:
        return f"{self.child}.{self.column}->{self.parent}.{self.parent_column}"


# The references between the raw tables, child first.
RAW_REFERENCES = (
    Reference("shop_orders", "customer_id", "buyers", "customer_id"),
    Reference("order_items", "order_id", "shop_orders", "order_id"),
    Reference("order_items", "product_id", "products", "product_id"),
    Reference("order_items", "seller_id", "sellers", "seller_id"),
    Reference("order_payments", "order_id", "shop_orders", "order_id"),
    Reference("order_reviews", "order_id", "shop_orders", "order_id"),
    Reference("products", "product_category_name", "category_translation", "product_category_name"),
)


def orphan_rows(ref: Reference, child: DataFrame, parent: DataFrame) -> DataFrame:
    """``relation, child_rows, orphan_rows`` for one reference.

    Child rows are counted per value first; the per-value counts are then
    left-joined to the distinct parent values, so the join moves one row per
    value instead of one per child row.
    """
    child_column, parent_column = quote(ref.column), quote(ref.parent_column)
    counts = (
        child.where(f"{child_column} IS NOT NULL")
        .groupBy(sql(child_column, "_value"))
        .agg(sql("count(1)", "_rows"))
    )
    parents = (
        parent.where(f"{parent_column} IS NOT NULL")
        .select(sql(parent_column, "_value"))
        .distinct()
        .select("_value", sql("true", "_found"))
    )
    joined = counts.join(parents, on="_value", how="left")
    return joined.agg(
        sql("CAST(coalesce(sum(_rows), 0) AS BIGINT)", "child_rows"),
        sql("CAST(coalesce(sum(CASE WHEN _found IS NULL THEN _rows END), 0) AS BIGINT)", "orphan_rows"),
    ).select(sql(f"'{ref.name}'", "relation"), "child_rows", "orphan_rows")


def orphan_references_report(
    tables: Mapping[str, DataFrame], references=RAW_REFERENCES
) -> DataFrame:
    """One row per reference with its child rows and orphan rows."""
    parts = [orphan_rows(r, tables[r.child], tables[r.parent]) for r in references]
    return reduce(DataFrame.unionByName, parts)


# Reference statements in DuckDB SQL over the raw tables, used to test the audits.
DUPLICATE_RAW_ROWS_REPORT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{name}' AS source_table, count(*)::BIGINT AS total_rows,
    (SELECT count(*) FROM (SELECT DISTINCT * FROM {name}))::BIGINT AS distinct_rows,
    (count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {name})))::BIGINT AS repeated_rows
FROM {name}"""
    for name in (
        "shop_orders",
        "order_items",
        "products",
        "category_translation",
        "buyers",
        "sellers",
        "order_payments",
        "order_reviews",
        "zip_geolocation",
    )
)

ORPHAN_REFERENCES_REPORT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{r.name}' AS relation, count(*)::BIGINT AS child_rows,
    count_if(NOT EXISTS (SELECT 1 FROM {r.parent} p WHERE p.{r.parent_column} = c.{r.column}))::BIGINT
        AS orphan_rows
FROM {r.child} c WHERE c.{r.column} IS NOT NULL"""
    for r in RAW_REFERENCES
)
