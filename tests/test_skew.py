"""A hot order and a hot seller are split across tasks, and results stay whole."""

from __future__ import annotations

from pyspark.sql import functions as F

from tidemart.plans import enrich, models
from tidemart.schemas import RAW_SCHEMAS
from tidemart.sources.raw import RawSources

SKEW_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def skewed_sources(spark, n_items: int = 30000) -> RawSources:
    """Made-up tables where order 'hot' holds a third of the items and seller 's0' another third."""
    n_orders = n_items // 3
    ids = spark.range(n_items)
    items = ids.select(
        F.when(F.col("id") % 3 == 0, F.lit("hot"))
        .otherwise(F.concat(F.lit("o"), (F.col("id") % n_orders).cast("string")))
        .alias("order_id"),
        (F.col("id") + 1).cast("int").alias("order_item_id"),
        F.concat(F.lit("p"), (F.col("id") % 50).cast("string")).alias("product_id"),
        F.when(F.col("id") % 3 == 1, F.lit("s0"))
        .otherwise(F.concat(F.lit("s"), (F.col("id") % 40).cast("string")))
        .alias("seller_id"),
        F.lit(None).cast("timestamp_ntz").alias("shipping_limit_date"),
        (F.col("id") % 100).cast("double").alias("price"),
        F.lit(1.0).alias("freight_value"),
    )
    orders = spark.range(n_orders + 5).select(
        F.when(F.col("id") == n_orders, F.lit("hot"))
        .otherwise(F.concat(F.lit("o"), F.col("id").cast("string")))
        .alias("order_id"),
        F.concat(F.lit("c"), (F.col("id") % 100).cast("string")).alias("customer_id"),
        F.lit("delivered").alias("order_status"),
        F.lit("2018-01-01 10:00:00").alias("order_purchase_timestamp"),
        F.lit(None).cast("string").alias("order_approved_at"),
        F.lit(None).cast("string").alias("order_delivered_carrier_date"),
        F.lit("2018-01-05 10:00:00").alias("order_delivered_customer_date"),
        F.lit("2018-01-10 00:00:00").alias("order_estimated_delivery_date"),
    )

    def frame(name, rows):
        return spark.createDataFrame(rows, RAW_SCHEMAS[name])

    return RawSources(
        shop_orders=orders,
        order_items=items,
        products=spark.range(50).select(
            F.concat(F.lit("p"), F.col("id").cast("string")).alias("product_id"),
            F.lit("cat").alias("product_category_name"),
            *[F.lit(None).cast("int").alias(f.name) for f in RAW_SCHEMAS["products"].fields[2:]],
        ),
        category_translation=frame("category_translation", [("cat", "category")]),
        buyers=spark.range(100).select(
            F.concat(F.lit("c"), F.col("id").cast("string")).alias("customer_id"),
            F.concat(F.lit("u"), F.col("id").cast("string")).alias("customer_unique_id"),
            F.lit("00000").alias("customer_zip_code_prefix"),
            F.lit("city").alias("customer_city"),
            F.lit("ST").alias("customer_state"),
        ),
        sellers=spark.range(41).select(
            F.concat(F.lit("s"), F.col("id").cast("string")).alias("seller_id"),
            F.lit("00000").alias("seller_zip_code_prefix"),
            F.lit("town").alias("seller_city"),
            F.lit("SS").alias("seller_state"),
        ),
        order_payments=frame("order_payments", [("hot", 1, "voucher", 1, 5.0)]),
        order_reviews=frame("order_reviews", [("r", "hot", 3, None, None, None, None)]),
    )


def test_hot_keys_are_split_and_rows_kept(spark):
    previous = {key: spark.conf.get(key, None) for key in SKEW_CONF}
    for key, value in SKEW_CONF.items():
        spark.conf.set(key, value)
    try:
        src = skewed_sources(spark)
        enriched = enrich.enrich_orders(src)
        counted = enriched.groupBy("order_id").agg(F.count(F.lit(1)).alias("n"))
        rows = {r["order_id"]: r["n"] for r in counted.collect()}
        plan = enriched._jdf.queryExecution().executedPlan().toString()
        enriched.collect()
        executed = enriched._jdf.queryExecution().executedPlan().toString()
        fact = models.fct_orders(models.stg_orders(enriched))
        fact_rows = fact.count()
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
    assert rows["hot"] == 10000
    assert sum(rows.values()) == 30000 + 4
    assert fact_rows == 30000 + 4
    assert "SortMergeJoin" in plan
    assert "skew=true" in executed
