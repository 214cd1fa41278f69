"""Numbering the rows of every group in order, without gathering a group in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemart.llm.storage import stage


def number_rows(rows: DataFrame, group: str, *order: str) -> DataFrame:
    """``rows`` with ``place`` (from 0, by ``order`` within ``group``) and ``size``, the rows of the group.

    Rows are dealt by ranges, so a large group is spread over many tasks. Each task
    numbers its own rows; how many rows of the group lie in earlier tasks comes from
    one count per task and group. Nulls come first and form a group of their own.
    """
    sorted_rows = stage(
        rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
        .withColumn("_row", F.monotonically_increasing_id()).withColumn("_task", F.expr("shiftright(_row, 33)")),
        "sorted-rows",
    )
    whole = Window.partitionBy("_group")
    earlier = whole.orderBy("_at").rowsBetween(Window.unboundedPreceding, -1)
    counts = (
        sorted_rows.groupBy(F.col(group).alias("_group"), F.col("_task").alias("_at"))
        .agg(F.min("_row").alias("_first"), F.count("*").alias("_n"))
        .withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
        .withColumn("size", F.sum("_n").over(whole))
    )
    same = (F.col("_task") == F.col("_at")) & F.col(group).eqNullSafe(F.col("_group"))
    placed = sorted_rows.join(counts, same).withColumn("place", F.expr("_row - _first + _before"))
    return placed.select(*rows.columns, "place", "size")
