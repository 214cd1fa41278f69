"""Declared schemas for the raw tables and the column contracts of the models.

Raw tables are always read with these schemas, never with inferred ones, so a
reordered or retyped source cannot silently change the meaning of a column.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _struct(*fields: tuple[str, DataType]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


STR = StringType()
INT = IntegerType()
DBL = DoubleType()
TS = TimestampNTZType()

# Order times arrive as exported text; they are parsed in the enrichment.
SHOP_ORDERS = _struct(
    ("order_id", STR),
    ("customer_id", STR),
    ("order_status", STR),
    ("order_purchase_timestamp", STR),
    ("order_approved_at", STR),
    ("order_delivered_carrier_date", STR),
    ("order_delivered_customer_date", STR),
    ("order_estimated_delivery_date", STR),
)

ORDER_ITEMS = _struct(
    ("order_id", STR),
    ("order_item_id", INT),
    ("product_id", STR),
    ("seller_id", STR),
    ("shipping_limit_date", TS),
    ("price", DBL),
    ("freight_value", DBL),
)

PRODUCTS = _struct(
    ("product_id", STR),
    ("product_category_name", STR),
    ("product_name_lenght", INT),
    ("product_description_lenght", INT),
    ("product_photos_qty", INT),
    ("product_weight_g", INT),
    ("product_length_cm", INT),
    ("product_height_cm", INT),
    ("product_width_cm", INT),
)

CATEGORY_TRANSLATION = _struct(
    ("product_category_name", STR),
    ("product_category_name_english", STR),
)

BUYERS = _struct(
    ("customer_id", STR),
    ("customer_unique_id", STR),
    ("customer_zip_code_prefix", STR),
    ("customer_city", STR),
    ("customer_state", STR),
)

SELLERS = _struct(
    ("seller_id", STR),
    ("seller_zip_code_prefix", STR),
    ("seller_city", STR),
    ("seller_state", STR),
)

ORDER_PAYMENTS = _struct(
    ("order_id", STR),
    ("payment_sequential", INT),
    ("payment_type", STR),
    ("payment_installments", INT),
    ("payment_value", DBL),
)

ORDER_REVIEWS = _struct(
    ("review_id", STR),
    ("order_id", STR),
    ("review_score", INT),
    ("review_comment_title", STR),
    ("review_comment_message", STR),
    ("review_creation_date", TS),
    ("review_answer_timestamp", TS),
)

ZIP_GEOLOCATION = _struct(
    ("geolocation_zip_code_prefix", STR),
    ("geolocation_lat", DBL),
    ("geolocation_lng", DBL),
    ("geolocation_city", STR),
    ("geolocation_state", STR),
)

# Raw table name -> declared schema. The first eight feed the enrichment;
# zip_geolocation is landed but never joined.
RAW_SCHEMAS: dict[str, StructType] = {
    "shop_orders": SHOP_ORDERS,
    "order_items": ORDER_ITEMS,
    "products": PRODUCTS,
    "category_translation": CATEGORY_TRANSLATION,
    "buyers": BUYERS,
    "sellers": SELLERS,
    "order_payments": ORDER_PAYMENTS,
    "order_reviews": ORDER_REVIEWS,
    "zip_geolocation": ZIP_GEOLOCATION,
}

ENRICHMENT_INPUTS = tuple(name for name in RAW_SCHEMAS if name != "zip_geolocation")

# The enriched item-level table: 28 columns, names and order are a contract.
ENRICHED = _struct(
    ("order_id", STR),
    ("order_item_id", INT),
    ("order_status", STR),
    ("order_purchase_timestamp", TS),
    ("order_purchase_date", DateType()),
    ("order_purchase_year", INT),
    ("order_purchase_month", INT),
    ("order_delivered_customer_date", TS),
    ("order_estimated_delivery_date", TS),
    ("delivery_days", DBL),
    ("estimated_delivery_days", DBL),
    ("is_on_time", BooleanType()),
    ("customer_id", STR),
    ("customer_unique_id", STR),
    ("customer_city", STR),
    ("customer_state", STR),
    ("product_id", STR),
    ("product_category_name", STR),
    ("product_category_name_english", STR),
    ("seller_id", STR),
    ("seller_city", STR),
    ("seller_state", STR),
    ("price", DBL),
    ("freight_value", DBL),
    ("total_item_value", DBL),
    ("payment_type", STR),
    ("payment_value", DBL),
    ("review_score", DBL),
)

ENRICHED_COLUMNS: list[str] = ENRICHED.fieldNames()

# The fact table puts the surrogate key in front of the enriched columns.
FACT = StructType([StructField("order_item_key", STR, True), *ENRICHED.fields])
FACT_COLUMNS: list[str] = FACT.fieldNames()

# Character limits of the warehouse table's text columns (VARCHAR(n)).
WAREHOUSE_VARCHAR_LIMITS: dict[str, int] = {
    "order_id": 50,
    "order_status": 30,
    "customer_id": 50,
    "customer_unique_id": 50,
    "customer_city": 100,
    "customer_state": 2,
    "product_id": 50,
    "product_category_name": 100,
    "product_category_name_english": 100,
    "seller_id": 50,
    "seller_city": 100,
    "seller_state": 2,
    "payment_type": 30,
}
