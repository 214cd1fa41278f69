"""Order-grain reductions and lookup tables used by the enrichment.

Payments and reviews are reduced to one row per order before any join, so the
item-level join never multiplies rows by the number of payments or reviews.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tidemart.functions.columns import sql
from tidemart.operators.topn import asc, desc, first_per_key


def dominant_payment(payments: DataFrame) -> DataFrame:
    """Per order, the single largest payment row: ``order_id, payment_type, payment_value``.

    The largest ``payment_value`` wins, NULL values rank last, ties go to the
    lowest ``payment_sequential`` and then to ``payment_type`` ascending. Values
    of one order are never added up, and the type text is copied unchanged.
    Exact repeated rows cannot change the choice.
    """
    slim = payments.select("order_id", "payment_sequential", "payment_type", "payment_value")
    chosen = first_per_key(
        slim,
        keys=["order_id"],
        order=[desc("payment_value"), asc("payment_sequential"), asc("payment_type")],
    )
    return chosen.select("order_id", "payment_type", "payment_value")


def order_review_score(reviews: DataFrame) -> DataFrame:
    """Mean of each order's non-NULL review scores: ``order_id, review_score``.

    Every review row counts, including repeated review ids; NULL when all of an
    order's scores are NULL.
    """
    return reviews.groupBy("order_id").agg(sql("avg(CAST(review_score AS DOUBLE))", "review_score"))


def translate_categories(products: DataFrame, translation: DataFrame) -> DataFrame:
    """Every product with its category and the English category name.

    The English name is NULL when the category is NULL or untranslated. The
    translation table has one row per category, so Spark broadcasts it from
    its measured size; no hint is forced.
    """
    names = translation.select("product_category_name", "product_category_name_english")
    return products.select("product_id", "product_category_name").join(
        names, on="product_category_name", how="left"
    ).select("product_id", "product_category_name", "product_category_name_english")


# Reference statements in DuckDB SQL over the raw tables, used in tests.
DOMINANT_PAYMENT_SQL = """SELECT order_id, payment_type, payment_value FROM (
    SELECT order_id, payment_type, payment_value,
        row_number() OVER (PARTITION BY order_id ORDER BY payment_value DESC NULLS LAST,
            payment_sequential ASC NULLS LAST, payment_type ASC NULLS LAST) AS rn
    FROM order_payments) WHERE rn = 1"""

ORDER_REVIEW_SCORE_SQL = """SELECT order_id, avg(review_score)::DOUBLE AS review_score
FROM order_reviews GROUP BY order_id"""

TRANSLATE_CATEGORIES_SQL = """SELECT p.product_id, p.product_category_name,
    t.product_category_name_english
FROM products p LEFT JOIN category_translation t
    ON p.product_category_name = t.product_category_name"""
