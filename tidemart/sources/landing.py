"""Landing raw tables in a raw area, never overwriting a table already landed."""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tidemart.sinks.files import has_data, move_own_path, write_parquet


def is_landed(spark: SparkSession, path: str) -> bool:
    """A table counts as landed if its file or folder is there with any data."""
    return has_data(spark, path)


def land_raw_sources(
    spark: SparkSession, tables: Mapping[str, DataFrame], raw_area: str
) -> DataFrame:
    """Store each table unchanged under ``<raw_area>/raw/<name>`` unless already landed.

    Returns ``source_table, action, rows``: ``landed`` or ``skipped``, and the
    rows the target holds for that table afterwards. A landed table is written
    with every column and row as given, repeats included; a skipped one is left
    untouched. An immediate rerun therefore skips every table. A table is written
    beside its place and then renamed, so a landing that was cut short leaves
    nothing under the table's name and the next run lands it.
    """
    report = []
    for name, df in tables.items():
        path = f"{raw_area.rstrip('/')}/raw/{name}"
        if is_landed(spark, path):
            rows = spark.read.parquet(path).count()
            report.append((name, "skipped", rows))
        else:
            staging = f"{raw_area.rstrip('/')}/raw/_{name}-{uuid.uuid4().hex[:12]}"
            written = write_parquet(df, staging)
            move_own_path(spark, staging, path)
            report.append((name, "landed", written.rows_written))
    return spark.createDataFrame(report, "source_table string, action string, rows bigint")


# Reference statement of a landing into an empty raw area, in DuckDB SQL over
# the raw tables: every table is landed with all of its rows.
LAND_RAW_SOURCES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS source_table, 'landed' AS action, count(*)::BIGINT AS rows FROM {name}"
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
