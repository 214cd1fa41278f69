"""Best-selling products while order items arrive, from a summary of bounded size.

The summary keeps a count for at most ``COUNTERS`` products. When more are in
play, the largest count that finds no room is taken off all of them. Each unit
taken off removes over ``COUNTERS`` items at once, so no product's count falls
short by more than a ``COUNTERS``-th part of all items, however many products
there are and in whatever order they come.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemart.functions.columns import sql
from tidemart.sinks.files import path_exists

COUNTERS = 4000
# A product is listed from this part of all items on.
LISTED_PART = 1000
_SUMMARY = "product_id string, items bigint, all_items bigint, batch bigint"


def merged_summary(counts: DataFrame, counters: int = COUNTERS) -> DataFrame:
    """``product_id, items`` reduced to at most ``counters`` products; repeated products are added up first."""
    summed = counts.groupBy("product_id").agg(F.sum("items").alias("items"))
    largest = summed.orderBy(F.desc("items"), "product_id").limit(counters + 1)
    excess = largest.agg(sql(f"if(count(1) > {counters}, min(items), 0)", "excess")).scalar()
    return largest.select("product_id", (F.col("items") - excess).alias("items")).where("items > 0")


def _stored(spark: SparkSession, folder: str, batch: int) -> DataFrame:
    """What the place of ``batch`` holds: its own summary or that of two batches before, or nothing."""
    path = f"{folder}/{batch % 2}"
    if path_exists(spark, f"{path}/_SUCCESS"):
        return spark.read.schema(_SUMMARY).parquet(path)
    return spark.createDataFrame([], _SUMMARY)


def start_top_products_stream(items: DataFrame, summary_dir: str, checkpoint_dir: str) -> StreamingQuery:
    """Keep the summary of a stream of order items up to date.

    Two versions take turns, so a batch that is repeated after a stop starts from
    the same summary as before and counts nothing twice.
    """

    def update(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        before = _stored(spark, summary_dir, batch_id - 1).where(F.col("batch") == batch_id - 1)
        # The row without a product holds the number of all items.
        sold = batch.where("product_id IS NOT NULL").groupBy("product_id").agg(F.count("*").alias("items"))
        known = before.where("product_id IS NOT NULL").select("product_id", "items")
        summary = merged_summary(sold.unionByName(known)).withColumn("all_items", F.lit(None).cast("long"))
        total = sold.select("items").union(before.where("product_id IS NULL").select("all_items")).agg(
            sql("CAST(NULL AS STRING)", "product_id"), sql("CAST(NULL AS BIGINT)", "items"), sql("coalesce(sum(items), 0)", "all_items")
        )
        rows = summary.unionByName(total).withColumn("batch", F.lit(batch_id).cast("long"))
        rows.coalesce(1).write.mode("overwrite").parquet(f"{summary_dir}/{batch_id % 2}")

    return items.writeStream.foreachBatch(update).option("checkpointLocation", checkpoint_dir).start()


def top_products(spark: SparkSession, summary_dir: str) -> DataFrame:
    """``product_id, items_sold_estimate`` of the products with more than a thousandth of all items.

    All of those are listed, and none with less than half as many. Estimates are
    never too high and at most a ``COUNTERS``-th of all items too low.
    """
    both = _stored(spark, summary_dir, 0).union(_stored(spark, summary_dir, 1))
    latest = both.where(F.col("batch") == both.select(F.max("batch")).scalar())
    total = latest.select(F.max("all_items")).scalar()
    enough = F.col("items") * LISTED_PART * COUNTERS > total * (COUNTERS - LISTED_PART)
    return latest.where("product_id IS NOT NULL").where(enough).select("product_id", sql("items", "items_sold_estimate"))
