"""People and their baskets: recency, frequency and value scores, categories bought together.

Scores compare each person with all others without sorting everybody in one
task: people are counted per different value first, the counts are summed band
by band, and only the four values where a score begins travel back to the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemart.functions.columns import sql
from tidemart.plans.models import sql_over_models

# Values per band. A band's values are ordered in one task, the bands in another.
BAND_WIDTH = 10_000


def person_activity(fct: DataFrame) -> DataFrame:
    """``customer_unique_id, last_date, total_orders, total_spent`` for every known person."""
    per_order = (
        fct.where("customer_unique_id IS NOT NULL")
        .groupBy("customer_unique_id", "order_id")
        .agg(sql("max(order_purchase_date)", "last_date"), sql("sum(total_item_value)", "_spent"))
    )
    return per_order.groupBy("customer_unique_id").agg(
        sql("max(last_date)", "last_date"),
        sql("count(1)", "total_orders"),
        sql("round(sum(_spent), 2)", "total_spent"),
    )


def _score_bounds(people: DataFrame, value: str) -> DataFrame:
    """One row ``bounds``: the smallest values of integer column ``value`` that score 2, 3, 4 and 5."""
    earlier = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    per_value = people.groupBy(sql(value, "_value")).agg(sql("count(1)", "_people"))
    per_value = per_value.select("*", sql(f"_value div {BAND_WIDTH}", "_band"))
    bands = per_value.groupBy("_band").agg(sql("sum(_people)", "_people"))
    bands = bands.select("_band", sql(f"coalesce(sum(_people) OVER (ORDER BY _band {earlier}), 0)", "_lower_bands"))
    in_band = f"coalesce(sum(_people) OVER (PARTITION BY _band ORDER BY _value {earlier}), 0)"
    total = people.select(F.count(F.lit(1))).scalar()
    scored = (
        per_value.select("_value", "_band", sql(in_band, "_lower_in_band"))
        .join(bands, "_band")
        .select("_value", sql("_lower_bands + _lower_in_band", "_worse"), total.alias("_total"))
        .select("_value", sql("1 + 5 * _worse div _total", "_score"))
    )
    starts = ", ".join(f"min(CASE WHEN _score >= {score} THEN _value END)" for score in (2, 3, 4, 5))
    return scored.agg(sql(f"array({starts})", "bounds"))


def customer_rfm_scores(activity: DataFrame) -> DataFrame:
    """Score every person of ``person_activity`` from 1 to 5 by recency, frequency and value.

    A score is 1 plus the whole part of 5b/n, b being the people with a strictly
    worse value and n all people, so equal values score equally. People without
    any known item value have spent the least. ``activity`` is read several
    times and should be stored or checkpointed.
    """
    latest = activity.select(F.max("last_date")).scalar()
    people = activity.select("*", latest.alias("_latest")).select(
        "customer_unique_id",
        sql("datediff(_latest, last_date)", "recency_days"),
        "total_orders",
        "total_spent",
        sql("CAST(datediff(last_date, DATE'1970-01-01') AS BIGINT)", "_recency"),
        sql("total_orders", "_frequency"),
        sql(f"coalesce(CAST(round(total_spent * 100) AS BIGINT), {-(10**17)})", "_monetary"),
    )
    measures = ("recency", "frequency", "monetary")
    bounds = [_score_bounds(people, f"_{m}").scalar().alias(f"_{m}_bounds") for m in measures]
    return people.select("*", *bounds).select(
        "customer_unique_id",
        "recency_days",
        "total_orders",
        "total_spent",
        *[sql(f"1 + size(filter(_{m}_bounds, b -> _{m} >= b))", f"{m}_score") for m in measures],
    )


def order_baskets(fct: DataFrame) -> DataFrame:
    """``categories, orders``: every set of translated categories that orders hold, and how many do."""
    return (
        fct.where("product_category_name_english IS NOT NULL")
        .groupBy("order_id")
        .agg(sql("array_sort(collect_set(product_category_name_english))", "categories"))
        .groupBy("categories")
        .agg(sql("count(1)", "orders"))
    )


def category_basket_pairs(baskets: DataFrame) -> DataFrame:
    """Pairs of categories bought in one order, with how much more often than by chance.

    Works on the different baskets of ``order_baskets``, not on orders, so a
    popular pair costs one row. ``lift`` above 1 means more often than chance.
    """
    single = baskets.select("orders", sql("explode(categories)", "category")).groupBy("category").agg(
        sql("sum(orders)", "orders")
    )
    pairs = (
        baskets.select("*", sql("explode(categories)", "category_a"))
        .select("orders", "category_a", sql("explode(filter(categories, c -> c > category_a))", "category_b"))
        .groupBy("category_a", "category_b")
        .agg(sql("sum(orders)", "orders_together"))
    )
    total = baskets.select(F.sum("orders")).scalar()
    return (
        pairs.join(single.select(sql("category", "category_a"), sql("orders", "orders_a")), "category_a")
        .join(single.select(sql("category", "category_b"), sql("orders", "orders_b")), "category_b")
        .select("*", total.alias("_total"))
        .select(
            "category_a",
            "category_b",
            "orders_together",
            "orders_a",
            "orders_b",
            sql("CAST(orders_together AS DOUBLE) * _total / (CAST(orders_a AS DOUBLE) * orders_b)", "lift"),
        )
    )


# Reference statements in DuckDB SQL over the raw tables.
CUSTOMER_RFM_SCORES_SQL = sql_over_models(
    """, people AS (
    SELECT customer_unique_id, max(order_purchase_date) AS last_date,
        count(DISTINCT order_id)::BIGINT AS total_orders, round(sum(total_item_value), 2) AS total_spent
    FROM fact WHERE customer_unique_id IS NOT NULL GROUP BY 1
)
SELECT customer_unique_id,
    CAST(date_diff('day', last_date, max(last_date) OVER ()) AS INTEGER) AS recency_days,
    total_orders, total_spent,
    CAST(1 + 5 * (rank() OVER (ORDER BY last_date) - 1) // count(*) OVER () AS INTEGER) AS recency_score,
    CAST(1 + 5 * (rank() OVER (ORDER BY total_orders) - 1) // count(*) OVER () AS INTEGER) AS frequency_score,
    CAST(1 + 5 * (rank() OVER (ORDER BY total_spent NULLS FIRST) - 1) // count(*) OVER () AS INTEGER)
        AS monetary_score
FROM people"""
)

CATEGORY_BASKET_PAIRS_SQL = sql_over_models(
    """, held AS (
    SELECT DISTINCT order_id, product_category_name_english AS category
    FROM fact WHERE product_category_name_english IS NOT NULL
), single AS (SELECT category, count(*) AS orders FROM held GROUP BY 1),
pairs AS (
    SELECT a.category AS category_a, b.category AS category_b, count(*) AS orders_together
    FROM held a JOIN held b ON a.order_id = b.order_id AND a.category < b.category GROUP BY 1, 2
)
SELECT category_a, category_b, orders_together, a.orders AS orders_a, b.orders AS orders_b,
    orders_together::DOUBLE * (SELECT count(DISTINCT order_id) FROM held) / (a.orders * b.orders) AS lift
FROM pairs JOIN single a ON a.category = category_a JOIN single b ON b.category = category_b"""
)
