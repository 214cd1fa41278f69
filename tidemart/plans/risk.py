"""Late-delivery risk: learn from delivered orders, score the open ones.

Each order becomes one feature row built only from what is known when it is
placed: the promised delivery time, the purchase calendar, the customer state,
the basket (items, sellers, price, freight) and whether any seller ships from
another state. Delivered orders are labelled late when they arrived after the
estimate. A logistic regression (Spark ML, trained with distributed gradient
aggregation) turns the features into a probability; open orders - not yet
delivered, not canceled or unavailable - are scored with it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemart.session import cut_lineage

NUMERIC_FEATURES = [
    "estimated_delivery_days",
    "purchase_month",
    "purchase_day_of_week",
    "purchase_hour",
    "items",
    "sellers",
    "basket_price",
    "basket_freight",
    "ships_across_states",
]
CATEGORICAL_FEATURES = ["customer_state"]

# Statuses of orders that will never be delivered; such orders are not scored.
CLOSED_STATUSES = ("canceled", "unavailable", "delivered")


def order_features(enriched: DataFrame) -> DataFrame:
    """One row per order with its features, label inputs and status.

    Built from item-grain enriched (or fact) rows with one grouped aggregate on
    ``order_id``; item counts and sums are per order.
    """
    first = F.first
    grouped = enriched.groupBy("order_id").agg(
        first("order_status", ignorenulls=True).alias("order_status"),
        first("order_purchase_timestamp", ignorenulls=True).alias("order_purchase_timestamp"),
        first("order_estimated_delivery_date", ignorenulls=True).alias(
            "order_estimated_delivery_date"
        ),
        first("order_delivered_customer_date", ignorenulls=True).alias(
            "order_delivered_customer_date"
        ),
        F.max(F.col("is_on_time").cast("int")).alias("_on_time"),
        first("estimated_delivery_days", ignorenulls=True).alias("estimated_delivery_days"),
        first("customer_state", ignorenulls=True).alias("customer_state"),
        F.count("order_item_id").cast("double").alias("items"),
        F.count_distinct("seller_id").cast("double").alias("sellers"),
        F.coalesce(F.sum("price"), F.lit(0.0)).alias("basket_price"),
        F.coalesce(F.sum("freight_value"), F.lit(0.0)).alias("basket_freight"),
        F.max(
            F.coalesce(
                (F.col("seller_state") != F.col("customer_state")).cast("double"), F.lit(0.0)
            )
        ).alias("ships_across_states"),
    )
    purchase = F.col("order_purchase_timestamp")
    return grouped.select(
        "order_id",
        "order_status",
        "order_purchase_timestamp",
        "order_estimated_delivery_date",
        "order_delivered_customer_date",
        "estimated_delivery_days",
        F.month(purchase).cast("double").alias("purchase_month"),
        F.dayofweek(purchase).cast("double").alias("purchase_day_of_week"),
        F.hour(purchase).cast("double").alias("purchase_hour"),
        "items",
        "sellers",
        "basket_price",
        "basket_freight",
        "ships_across_states",
        F.coalesce(F.col("customer_state"), F.lit("unknown")).alias("customer_state"),
        F.when(
            F.col("order_delivered_customer_date").isNotNull()
            & F.col("order_estimated_delivery_date").isNotNull(),
            1.0 - F.col("_on_time"),
        )
        .cast("double")
        .alias("late"),
    )


def delivered(features: DataFrame) -> DataFrame:
    """Orders delivered at a known time and with an estimate, labelled ``late``."""
    return features.where(F.col("late").isNotNull())


def open_orders(features: DataFrame) -> DataFrame:
    """Orders with an estimate that are not delivered yet but may still be."""
    status = F.lower(F.trim(F.col("order_status")))
    return features.where(
        F.col("order_delivered_customer_date").isNull()
        & F.col("order_estimated_delivery_date").isNotNull()
        & ~F.coalesce(status.isin(*CLOSED_STATUSES), F.lit(False))
    )


def risk_pipeline(reg_param: float = 0.01, max_iter: int = 100) -> Pipeline:
    indexers = [
        StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep")
        for c in CATEGORICAL_FEATURES
    ]
    encoder = OneHotEncoder(
        inputCols=[f"{c}_idx" for c in CATEGORICAL_FEATURES],
        outputCols=[f"{c}_vec" for c in CATEGORICAL_FEATURES],
        handleInvalid="keep",
    )
    assembler = VectorAssembler(
        inputCols=NUMERIC_FEATURES + [f"{c}_vec" for c in CATEGORICAL_FEATURES],
        outputCol="features",
    )
    model = LogisticRegression(
        featuresCol="features", labelCol="late", regParam=reg_param, maxIter=max_iter
    )
    return Pipeline(stages=[*indexers, encoder, assembler, model])


@dataclass(frozen=True)
class RiskModel:
    model: PipelineModel

    def score(self, features: DataFrame) -> DataFrame:
        """``order_id``, key dates and ``late_probability`` per feature row."""
        scored = self.model.transform(features)
        return scored.select(
            "order_id",
            "order_status",
            "order_purchase_timestamp",
            "order_estimated_delivery_date",
            vector_to_array("probability")[1].alias("late_probability"),
        )


def train(features: DataFrame, model_dir: str, reg_param: float = 0.01) -> RiskModel:
    """Fit the risk pipeline on delivered orders, store it in ``model_dir`` and load it back.

    Scoring always uses the stored model, the artefact a scheduled scoring job
    would load; the reloaded model also carries no training summary.
    """
    fitted = risk_pipeline(reg_param).fit(delivered(features))
    fitted.write().overwrite().save(model_dir)
    return RiskModel(PipelineModel.load(model_dir))


def score_open_orders(enriched: DataFrame, model_dir: str) -> DataFrame:
    """Train on delivered orders and return open orders with their late probability."""
    features = cut_lineage(order_features(enriched))
    model = train(features, model_dir)
    scored = model.score(open_orders(features))
    return scored.withColumn("predicted_late", F.col("late_probability") >= 0.5)
