"""The enrichment: raw tables to one item-level table of 28 columns.

Shape of the plan (see ``enrich_orders``):

* order grain: parsed orders, left-joined to buyers (on ``customer_id``), to the
  dominant payment and to the mean review score (both already one row per
  ``order_id``, and already hash-partitioned by it from their aggregation);
* item grain: items left-joined to translated products and to sellers;
* the two sides meet on ``order_id``; an order without items keeps one row
  with NULL item, product and seller columns.

Repeated input rows multiply and nothing is deduplicated here; the fact table
does that. Rows without a readable purchase time are dropped before any join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tidemart.functions.columns import sql
from tidemart.functions.timestamps import days_between, on_time, parse_order_time
from tidemart.operators.lookups import dominant_payment, order_review_score, translate_categories
from tidemart.schemas import ENRICHED_COLUMNS
from tidemart.sources.raw import RawSources

ORDER_TIME_COLUMNS = [
    "order_id",
    "order_purchase_timestamp",
    "order_purchase_date",
    "order_purchase_year",
    "order_purchase_month",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
    "delivery_days",
    "estimated_delivery_days",
    "is_on_time",
]


def parse_orders(shop_orders: DataFrame) -> DataFrame:
    """Per raw order row: parsed times, purchase calendar parts, durations, on-time flag.

    Keeps ``order_id``, ``customer_id`` and ``order_status`` unchanged. Times
    that are NULL or not ``yyyy-MM-dd HH:mm:ss`` become NULL.
    """
    columns = ["order_id", "customer_id", "order_status", *ORDER_TIME_COLUMNS[1:]]
    return with_durations(parse_times(shop_orders)).select(*columns)


def parse_times(shop_orders: DataFrame) -> DataFrame:
    """Per raw order row: its ids, status and parsed times."""
    times = ("order_purchase_timestamp", "order_delivered_customer_date", "order_estimated_delivery_date")
    return shop_orders.select("order_id", "customer_id", "order_status", *[parse_order_time(c, c) for c in times])


def with_durations(orders: DataFrame) -> DataFrame:
    """Add what follows from the parsed times: purchase calendar parts, durations, on-time flag."""
    purchase = "order_purchase_timestamp"
    return orders.select(
        "*",
        sql(f"to_date({purchase})", "order_purchase_date"),
        sql(f"year({purchase})", "order_purchase_year"),
        sql(f"month({purchase})", "order_purchase_month"),
        days_between(purchase, "order_delivered_customer_date", "delivery_days"),
        days_between(purchase, "order_estimated_delivery_date", "estimated_delivery_days"),
        on_time("order_delivered_customer_date", "order_estimated_delivery_date", "is_on_time"),
    )


def parse_order_timestamps(shop_orders: DataFrame) -> DataFrame:
    """One row per distinct ``order_id`` with its parsed times and durations.

    Repeats of an order are exact copies, so any one of them represents it.
    ``dropDuplicates`` on the key aggregates map-side first, so many copies of
    one order are collapsed before the shuffle.
    """
    return parse_orders(shop_orders.dropDuplicates(["order_id"])).select(*ORDER_TIME_COLUMNS)


def order_grain(src: RawSources) -> DataFrame:
    """Dated orders with buyer, dominant payment and mean review: one row per order row.

    What follows from the times is left to the caller, so that the joins move fewer columns.
    """
    orders = parse_times(src.shop_orders).where("order_purchase_timestamp IS NOT NULL")
    buyers = src.buyers.select(
        "customer_id", "customer_unique_id", "customer_city", "customer_state"
    )
    return (
        orders.join(buyers, on="customer_id", how="left")
        .join(dominant_payment(src.order_payments), on="order_id", how="left")
        .join(order_review_score(src.order_reviews), on="order_id", how="left")
    )


def item_grain(src: RawSources) -> DataFrame:
    """Items with product category, English name and seller place."""
    items = src.order_items.select(
        "order_id", "order_item_id", "product_id", "seller_id", "price", "freight_value"
    )
    products = translate_categories(src.products, src.category_translation)
    sellers = src.sellers.select("seller_id", "seller_city", "seller_state")
    return items.join(products, on="product_id", how="left").join(
        sellers, on="seller_id", how="left"
    )


def enrich_orders(src: RawSources) -> DataFrame:
    """The 28-column item-level table (see the module docstring for the plan).

    Semantically ``orders LEFT JOIN items``. It is written as an inner join plus
    the orders that have no item at all, because adaptive execution can split
    a skewed key on either side of an inner join but only on the left side of
    a left join: one order holding a large share of all item rows would
    otherwise be joined by a single task. The item-less orders come from an
    anti join against the distinct item order ids, which are reduced map-side
    first. Both branches shuffle the order side; what they join to it is shuffled
    once and reused.
    """
    orders = order_grain(src)
    items = item_grain(src)
    matched = orders.join(items, on="order_id", how="inner")
    item_orders = src.order_items.select("order_id").distinct()
    missing_item_columns = [c for c in items.columns if c != "order_id"]
    itemless = orders.join(item_orders, on="order_id", how="left_anti").select(
        "*", *[sql(f"CAST(NULL AS {t})", c) for c, t in items.select(*missing_item_columns).dtypes]
    )
    joined = with_durations(matched.unionByName(itemless))
    total = sql("`price` + `freight_value`", "total_item_value")
    return joined.select(*[total if c == "total_item_value" else c for c in ENRICHED_COLUMNS])


# Reference statement of the enriched rows in DuckDB SQL, over the raw tables
# registered as views under their own names. It is an independent second
# implementation used to test ``enrich_orders`` and every model built on it.
ENRICHED_ROWS_CTE = r"""
raw_orders AS (
    SELECT order_id, customer_id, order_status,
        CASE WHEN regexp_full_match(order_purchase_timestamp,
                '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
            THEN try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') END AS purchase_ts,
        CASE WHEN regexp_full_match(order_delivered_customer_date,
                '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
            THEN try_strptime(order_delivered_customer_date, '%Y-%m-%d %H:%M:%S') END AS delivered_ts,
        CASE WHEN regexp_full_match(order_estimated_delivery_date,
                '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
            THEN try_strptime(order_estimated_delivery_date, '%Y-%m-%d %H:%M:%S') END AS estimated_ts
    FROM shop_orders
),
top_payment AS (
    SELECT order_id, payment_type, payment_value FROM (
        SELECT order_id, payment_type, payment_value,
            row_number() OVER (PARTITION BY order_id ORDER BY payment_value DESC NULLS LAST,
                payment_sequential ASC NULLS LAST, payment_type ASC NULLS LAST) AS rn
        FROM order_payments) WHERE rn = 1
),
mean_review AS (
    SELECT order_id, avg(review_score)::DOUBLE AS review_score FROM order_reviews GROUP BY order_id
),
product_names AS (
    SELECT p.product_id, p.product_category_name, t.product_category_name_english
    FROM products p LEFT JOIN category_translation t
        ON p.product_category_name = t.product_category_name
),
enriched AS (
    SELECT o.order_id, i.order_item_id, o.order_status,
        o.purchase_ts AS order_purchase_timestamp,
        CAST(o.purchase_ts AS DATE) AS order_purchase_date,
        CAST(year(o.purchase_ts) AS INTEGER) AS order_purchase_year,
        CAST(month(o.purchase_ts) AS INTEGER) AS order_purchase_month,
        o.delivered_ts AS order_delivered_customer_date,
        o.estimated_ts AS order_estimated_delivery_date,
        (epoch(o.delivered_ts) - epoch(o.purchase_ts)) / 86400.0::DOUBLE AS delivery_days,
        (epoch(o.estimated_ts) - epoch(o.purchase_ts)) / 86400.0::DOUBLE AS estimated_delivery_days,
        coalesce(o.delivered_ts <= o.estimated_ts, false) AS is_on_time,
        o.customer_id, b.customer_unique_id, b.customer_city, b.customer_state,
        i.product_id, pn.product_category_name, pn.product_category_name_english,
        i.seller_id, s.seller_city, s.seller_state,
        i.price, i.freight_value, i.price + i.freight_value AS total_item_value,
        tp.payment_type, tp.payment_value, mr.review_score
    FROM raw_orders o
    LEFT JOIN order_items i ON i.order_id = o.order_id
    LEFT JOIN product_names pn ON pn.product_id = i.product_id
    LEFT JOIN buyers b ON b.customer_id = o.customer_id
    LEFT JOIN sellers s ON s.seller_id = i.seller_id
    LEFT JOIN top_payment tp ON tp.order_id = o.order_id
    LEFT JOIN mean_review mr ON mr.order_id = o.order_id
    WHERE o.purchase_ts IS NOT NULL
)"""

ENRICH_ORDERS_SQL = "WITH " + ENRICHED_ROWS_CTE + "\nSELECT * FROM enriched"

# Reference statement of parse_order_timestamps (one row per distinct order).
PARSE_ORDER_TIMESTAMPS_SQL = (
    "WITH "
    + ENRICHED_ROWS_CTE
    + r""",
distinct_orders AS (SELECT DISTINCT ON (order_id) * FROM raw_orders)
SELECT order_id,
    purchase_ts AS order_purchase_timestamp,
    CAST(purchase_ts AS DATE) AS order_purchase_date,
    CAST(year(purchase_ts) AS INTEGER) AS order_purchase_year,
    CAST(month(purchase_ts) AS INTEGER) AS order_purchase_month,
    delivered_ts AS order_delivered_customer_date,
    estimated_ts AS order_estimated_delivery_date,
    (epoch(delivered_ts) - epoch(purchase_ts)) / 86400.0::DOUBLE AS delivery_days,
    (epoch(estimated_ts) - epoch(purchase_ts)) / 86400.0::DOUBLE AS estimated_delivery_days,
    coalesce(delivered_ts <= estimated_ts, false) AS is_on_time
FROM distinct_orders"""
)
