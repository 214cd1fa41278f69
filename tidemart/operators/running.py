"""Places and running totals over all rows, without gathering them in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemart.session import stage_parquet


def with_running_total(rows: DataFrame, value: str, *order: Column) -> DataFrame:
    """``rows`` with ``place`` from 1 and ``before``, the sum of ``value`` over all rows ahead in ``order``.

    Rows are dealt by ranges and numbered range by range; only one row per range is
    then added up in order. ``order`` must leave no ties.
    """
    ranged = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    ranged = stage_parquet(ranged.withColumn("_row", F.monotonically_increasing_id()), "sorted-rows")
    ranged = ranged.withColumn("_range", F.expr("shiftright(_row, 33)"))
    per_range = ranged.groupBy("_range").agg(F.count("*").alias("_n"), F.sum(value).alias("_sum"))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_range.select(
        "_range", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_before") for c in ("_n", "_sum")]
    )
    inside = Window.partitionBy("_range").orderBy("_row")
    ahead = F.coalesce(F.sum(value).over(inside.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    numbered = ranged.withColumns({"place": F.row_number().over(inside), "before": ahead}).join(offsets, "_range")
    return numbered.select(
        *rows.columns, (F.col("place") + F.col("_n_before")).alias("place"), (F.col("before") + F.col("_sum_before")).alias("before")
    )
