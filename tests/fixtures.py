"""Small hand-built raw tables covering the semantic edge cases.

All rows are made up for the tests. Orders (all in 2018):

* e1 - three items, a split payment and two reviews;
* e2 - delivered six hours after the promised day began (late), its only item
  row repeated, two tied largest payments;
* e3 - canceled, no items, payment or review;
* e4 - delivered exactly at the estimate, an untranslated category;
* e5 - an unreadable purchase time, dropped by the enrichment.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from tidemart.schemas import RAW_SCHEMAS
from tidemart.sources.raw import RawSources

ORDERS = [
    ("e1", "c1", "delivered", "2018-01-01 00:00:00", None, None, "2018-01-03 12:00:00", "2018-01-11 00:00:00"),
    ("e2", "c2", "delivered", "2018-01-06 00:00:00", None, None, "2018-01-16 06:00:00", "2018-01-16 00:00:00"),
    ("e3", "c3", "canceled", "2018-02-04 00:00:00", None, None, None, "2018-02-14 00:00:00"),
    ("e4", "c1", "delivered", "2018-03-01 00:00:00", None, None, "2018-03-05 00:00:00", "2018-03-05 00:00:00"),
    ("e5", "c1", "created", "not-a-date", None, None, None, None),
]

ITEMS = [
    ("e1", 1, "p1", "s1", None, 10.0, 2.0),
    ("e1", 2, "p1", "s1", None, 10.0, 2.0),
    ("e1", 3, "p2", "s2", None, 30.0, 6.0),
    ("e2", 1, "p2", "s2", None, 40.0, 4.0),
    ("e2", 1, "p2", "s2", None, 40.0, 4.0),
    ("e4", 1, "p3", "s1", None, 20.0, 0.0),
    ("e5", 1, "p1", "s1", None, 99.0, 1.0),
]

PRODUCTS = [
    ("p1", "cat_a", None, None, None, None, None, None, None),
    ("p2", "cat_b", None, None, None, None, None, None, None),
    ("p3", "cat_x", None, None, None, None, None, None, None),
]

TRANSLATION = [("cat_a", "alpha"), ("cat_b", "beta")]

BUYERS = [
    ("c1", "u1", "01001", "north", "AA"),
    ("c2", "u1", "01001", "north", "AA"),
    ("c3", "u3", "02002", "south", "BB"),
]

SELLERS = [("s1", "03003", "east", "AA"), ("s2", "04004", "west", "BB")]

PAYMENTS = [
    ("e1", 1, "voucher", 1, 15.0),
    ("e1", 2, "credit_card", 3, 45.0),
    ("e2", 1, "boleto", 1, 22.0),
    ("e2", 2, "voucher", 1, 22.0),
    ("e4", 1, "credit_card", 1, 20.0),
]

REVIEWS = [
    ("r1", "e1", 5, None, None, None, None),
    ("r2", "e1", 4, None, None, None, None),
    ("r3", "e2", 1, "late", 'Arrived "late",\nsecond line', None, None),
]


def edge_sources(spark: SparkSession) -> RawSources:
    def frame(name, rows):
        return spark.createDataFrame(rows, RAW_SCHEMAS[name])

    return RawSources(
        shop_orders=frame("shop_orders", ORDERS),
        order_items=frame("order_items", ITEMS),
        products=frame("products", PRODUCTS),
        category_translation=frame("category_translation", TRANSLATION),
        buyers=frame("buyers", BUYERS),
        sellers=frame("sellers", SELLERS),
        order_payments=frame("order_payments", PAYMENTS),
        order_reviews=frame("order_reviews", REVIEWS),
    )


def write_sources(sources: RawSources, folder: str) -> None:
    """Store the tables as ``<folder>/<name>.parquet`` so jobs can read them."""
    for name in RawSources.__dataclass_fields__:
        getattr(sources, name).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
