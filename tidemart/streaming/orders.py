"""Structured Streaming jobs over the stream of raw order rows.

Order rows land as Parquet files in a folder; each job reads them in arrival
order with the declared raw schema. Progress lives in a checkpoint folder, so a
stopped job restarted with the same checkpoint resumes where it stopped and
writes no row twice:

* ``start_enrich_stream``  - enriches each arriving order row against fixed
  lookups and appends the rows to a Parquet sink (exactly-once file sink).
* ``start_dedup_stream``   - keeps the first row of every ``order_id``; the ids
  seen so far are streaming state, so a copy arriving at any later time is
  dropped. The state store is RocksDB-backed and grows with distinct orders.
* ``start_monthly_stream`` - running distinct orders and delivered orders per
  purchase month, rewritten as a small table after every micro-batch.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tidemart.functions.columns import sql
from tidemart.operators.lookups import dominant_payment, order_review_score
from tidemart.functions.timestamps import parse_order_time_sql
from tidemart.plans import enrich
from tidemart.schemas import ENRICHED_COLUMNS, SHOP_ORDERS
from tidemart.session import stage_parquet
from tidemart.sources.raw import RawSources


def read_order_stream(
    spark: SparkSession,
    landing_dir: str,
    max_files_per_trigger: int | None = None,
    schema: StructType = SHOP_ORDERS,
) -> DataFrame:
    """Stream raw order rows, or those of the table with ``schema``, from Parquet files landing in ``landing_dir``, or from one file.

    Files are taken oldest first; ``max_files_per_trigger`` bounds the size of a
    micro-batch.
    """
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    path = spark._jvm.org.apache.hadoop.fs.Path(landing_dir)
    if path.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(path).isFile():
        # A stream watches folders; this one admits the one file only.
        reader, landing_dir = reader.option("pathGlobFilter", path.getName()), path.getParent().toString()
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing_dir)


@dataclass(frozen=True)
class StaticLookups:
    """Order-independent inputs of the enrichment, materialised once per run."""

    buyers: DataFrame
    payments: DataFrame
    reviews: DataFrame
    items: DataFrame
    item_orders: DataFrame


def materialise_lookups(sources: RawSources) -> StaticLookups:
    """Reduce and join the fixed tables once and store them as Parquet.

    Without this, every micro-batch would recompute the item/product/seller
    joins and the payment and review reductions.
    """
    buyers = sources.buyers.select(
        "customer_id", "customer_unique_id", "customer_city", "customer_state"
    )
    return StaticLookups(
        buyers=stage_parquet(buyers, "stream-lookup"),
        payments=stage_parquet(dominant_payment(sources.order_payments), "stream-lookup"),
        reviews=stage_parquet(order_review_score(sources.order_reviews), "stream-lookup"),
        items=stage_parquet(enrich.item_grain(sources), "stream-lookup"),
        item_orders=stage_parquet(sources.order_items.select("order_id").distinct(), "stream-lookup"),
    )


def enrich_order_rows(orders: DataFrame, lookups: StaticLookups) -> DataFrame:
    """Enriched rows of a (streaming or static) frame of raw order rows.

    As in the batch enrichment, items are attached with an inner join plus the
    orders that have none (an anti join against the distinct item order ids),
    so a hot order's items can be split across tasks.
    """
    parsed = (
        enrich.parse_orders(orders)
        .where("order_purchase_timestamp IS NOT NULL")
        .join(lookups.buyers, on="customer_id", how="left")
        .join(lookups.payments, on="order_id", how="left")
        .join(lookups.reviews, on="order_id", how="left")
    )
    item_columns = [(c, t) for c, t in lookups.items.dtypes if c != "order_id"]
    itemless = parsed.join(lookups.item_orders, on="order_id", how="left_anti").select(
        "*", *[sql(f"CAST(NULL AS {t})", c) for c, t in item_columns]
    )
    joined = parsed.join(lookups.items, on="order_id", how="inner").unionByName(itemless)
    total = sql("`price` + `freight_value`", "total_item_value")
    return joined.select(*[total if c == "total_item_value" else c for c in ENRICHED_COLUMNS])


def start_enrich_stream(
    orders: DataFrame, lookups: StaticLookups, sink_dir: str, checkpoint_dir: str
) -> StreamingQuery:
    """Append enriched rows of every arriving order row to a Parquet sink."""
    return (
        enrich_order_rows(orders, lookups)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("path", sink_dir)
        .option("checkpointLocation", checkpoint_dir)
        .start()
    )


def start_dedup_stream(orders: DataFrame, sink_dir: str, checkpoint_dir: str) -> StreamingQuery:
    """Append each order's first arriving row once; later copies add nothing."""
    return (
        orders.dropDuplicates(["order_id"])
        .writeStream.format("parquet")
        .outputMode("append")
        .option("path", sink_dir)
        .option("checkpointLocation", checkpoint_dir)
        .start()
    )


def monthly_counts(orders: DataFrame) -> DataFrame:
    """Distinct orders and delivered orders per purchase month of a frame of raw rows.

    Rows whose purchase time is not a valid ``yyyy-MM-dd HH:mm:ss`` are ignored,
    repeats of an order count once, and nothing is dropped for lateness.
    """
    purchase = parse_order_time_sql("order_purchase_timestamp")
    delivered = parse_order_time_sql("order_delivered_customer_date")
    dated = orders.select(
        "order_id",
        sql(f"date_format({purchase}, 'yyyy-MM')", "year_month"),
        sql(f"{delivered} IS NOT NULL", "_delivered"),
    ).where("year_month IS NOT NULL")
    return (
        dated.dropDuplicates(["order_id"])
        .groupBy("year_month")
        .agg(
            sql("count(1)", "total_orders"),
            sql("count_if(_delivered)", "delivered_orders"),
        )
    )


def start_monthly_stream(orders: DataFrame, table_dir: str, checkpoint_dir: str) -> StreamingQuery:
    """Keep a Parquet table of running monthly counts, replaced after each micro-batch.

    The aggregation runs in complete mode, so each micro-batch carries the whole
    (one row per month) result; writing it with overwrite makes a replayed batch
    idempotent.
    """

    def replace_table(batch: DataFrame, batch_id: int) -> None:
        batch.coalesce(1).write.mode("overwrite").parquet(table_dir)

    return (
        monthly_counts(orders)
        .writeStream.outputMode("complete")
        .foreachBatch(replace_table)
        .option("checkpointLocation", checkpoint_dir)
        .start()
    )


# Reference statements in DuckDB SQL of the final sink contents once every
# order row has arrived, over the raw tables; used in tests.
STREAM_DEDUP_ORDERS_SQL = "SELECT DISTINCT ON (order_id) * FROM shop_orders"


def _monthly_sql() -> str:
    return (
        "WITH "
        + enrich.ENRICHED_ROWS_CTE
        + """
SELECT strftime(purchase_ts, '%Y-%m') AS year_month,
    count(DISTINCT order_id)::BIGINT AS total_orders,
    count(DISTINCT CASE WHEN delivered_ts IS NOT NULL THEN order_id END)::BIGINT AS delivered_orders
FROM raw_orders WHERE purchase_ts IS NOT NULL GROUP BY 1"""
    )


STREAM_MONTHLY_ORDERS_SQL = _monthly_sql()
