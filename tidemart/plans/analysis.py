"""Further analyses of the fact table, the dimensions and the raw tables.

All are grouped aggregates. Distinct order counts run as Spark's two-step
distinct aggregation (first by group and order, then by group), so a group
holding a large share of rows is still reduced map-side before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemart.functions import measures as m
from tidemart.functions.calendar import year_month
from tidemart.functions.columns import null_safe_ratio, sql
from tidemart.functions.timestamps import wallclock_seconds
from tidemart.plans.reports import TOP_K, share_of_total

# Relative standard error of the distinct-person estimate. Three standard
# errors stay within 3 % of the exact count.
UNIQUE_CUSTOMERS_RSD = 0.01

# Rank accuracy of approximate quantiles: ranks are off by at most n / accuracy.
QUANTILE_ACCURACY = 10000


def monthly_revenue_growth(monthly: DataFrame) -> DataFrame:
    """Month-over-month change of orders and revenue.

    The previous values come from the calendar month just before (a gap month
    gives NULL), found with an equi-join on the shifted month rather than a
    window over the whole mart. Growth is NULL when the previous value is NULL
    or 0.
    """
    current = monthly.select(
        "year_month",
        "total_orders",
        "total_revenue",
        sql(
            "date_format(add_months(to_date(concat(year_month, '-01')), -1), 'yyyy-MM')",
            "_prev_month",
        ),
    )
    previous = monthly.select(
        sql("year_month", "_prev_month"),
        sql("total_orders", "prev_month_orders"),
        sql("total_revenue", "prev_month_revenue"),
    )
    joined = current.join(previous, on="_prev_month", how="left")
    return joined.select(
        "year_month",
        "total_orders",
        "total_revenue",
        "prev_month_orders",
        "prev_month_revenue",
        null_safe_ratio("total_orders - prev_month_orders", "prev_month_orders", "order_growth"),
        null_safe_ratio(
            "total_revenue - prev_month_revenue", "prev_month_revenue", "revenue_growth"
        ),
    )


def category_monthly_revenue(fct: DataFrame) -> DataFrame:
    """Orders, items and revenue per translated category and purchase month."""
    return (
        fct.where("product_category_name_english IS NOT NULL")
        .groupBy("product_category_name_english", year_month("order_purchase_date", "year_month"))
        .agg(
            m.total_orders(),
            m.total_order_items(),
            m.total("total_item_value", "total_revenue"),
        )
    )


def state_to_state_shipping(fct: DataFrame) -> DataFrame:
    """Flows from seller state to customer state: orders, items, mean freight and days."""
    return (
        fct.where("seller_state IS NOT NULL AND customer_state IS NOT NULL")
        .groupBy("seller_state", "customer_state")
        .agg(
            m.total_orders(),
            m.total_order_items(),
            m.mean("freight_value", "avg_freight_value"),
            m.mean("delivery_days", "avg_delivery_days"),
        )
    )


def repeat_customers(fct: DataFrame) -> DataFrame:
    """People with at least two distinct orders: count, first and last date, total spent."""
    return (
        fct.where("customer_unique_id IS NOT NULL")
        .groupBy("customer_unique_id")
        .agg(
            m.total_orders(),
            sql("min(order_purchase_date)", "first_purchase_date"),
            sql("max(order_purchase_date)", "last_purchase_date"),
            m.total("total_item_value", "total_spent"),
        )
        .where("total_orders >= 2")
    )


def review_score_by_delivery_outcome(fct: DataFrame) -> DataFrame:
    """Orders and mean review for on-time, late and undelivered orders."""
    outcome = sql(
        "CASE WHEN is_on_time THEN 'on_time' "
        "WHEN order_delivered_customer_date IS NOT NULL THEN 'late' "
        "ELSE 'undelivered' END",
        "outcome",
    )
    return fct.groupBy(outcome).agg(m.total_orders(), m.mean("review_score", "avg_review_score"))


def top_sellers_by_revenue(dim_seller: DataFrame, k: int = TOP_K) -> DataFrame:
    """The ``k`` sellers with the highest price revenue (NULL first, ties by id)."""
    return (
        dim_seller.orderBy(sql("total_revenue").desc_nulls_first(), sql("seller_id").asc_nulls_last())
        .limit(k)
        .select("seller_id", "seller_state", "seller_city", "total_orders", "total_revenue")
    )


def seller_on_time_performance(fct: DataFrame) -> DataFrame:
    """Per seller: orders, delivered orders, on-time orders and on-time share of delivered.

    Rows are first reduced to one per (seller, order) - map-side, and split by
    order so a hot seller spreads over many tasks - carrying the order's
    delivered and on-time flags (the same on all of its rows). The per-seller
    counts are then plain sums, which avoids three distinct aggregates (and
    the row-tripling expansion Spark uses for them).
    """
    per_order = (
        fct.where("seller_id IS NOT NULL")
        .groupBy("seller_id", "order_id")
        .agg(
            sql("max(CAST(order_delivered_customer_date IS NOT NULL AS INT))", "_delivered"),
            sql("max(CAST(is_on_time AS INT))", "_on_time"),
        )
    )
    grouped = per_order.groupBy("seller_id").agg(
        sql("count(1)", "total_orders"),
        sql("CAST(sum(_delivered) AS BIGINT)", "delivered_orders"),
        sql("CAST(sum(_on_time) AS BIGINT)", "on_time_orders"),
    )
    return grouped.select(
        "*", null_safe_ratio("on_time_orders", "delivered_orders", "on_time_share")
    )


def state_monthly_orders(fct: DataFrame) -> DataFrame:
    """Orders and revenue per customer state and purchase month."""
    return (
        fct.where("customer_state IS NOT NULL")
        .groupBy("customer_state", year_month("order_purchase_date", "year_month"))
        .agg(m.total_orders(), m.total("total_item_value", "total_revenue"))
    )


def installments_by_payment_type(payments: DataFrame) -> DataFrame:
    """Payments, total and mean value per type and installment count, copies counted once.

    Rows sharing (order_id, payment_sequential) are exact copies, so dropping
    duplicates on that key keeps one payment each.
    """
    unique = payments.dropDuplicates(["order_id", "payment_sequential"])
    return unique.groupBy("payment_type", "payment_installments").agg(
        sql("count(1)", "payments"),
        sql("sum(payment_value)", "total_value"),
        sql("avg(payment_value)", "avg_value"),
    )


def order_status_summary(shop_orders: DataFrame) -> DataFrame:
    """Orders and share of orders per exported status (exact text)."""
    per_status = shop_orders.groupBy("order_status").agg(m.total_orders())
    return share_of_total(per_status, "total_orders", "order_share")


def approx_unique_customers_by_month(fct: DataFrame) -> DataFrame:
    """Estimated distinct people per purchase month (HyperLogLog++, 1 % standard error).

    The sketch is mergeable, so each task sends one small sketch per month
    instead of every person id.
    """
    return fct.groupBy(year_month("order_purchase_date", "year_month")).agg(
        sql(
            f"CAST(approx_count_distinct(customer_unique_id, {UNIQUE_CUSTOMERS_RSD}) AS DOUBLE)",
            "unique_customers_estimate",
        )
    )


def approx_delivery_quantiles_by_state(fct: DataFrame) -> DataFrame:
    """Delivered orders and approximate median and 90th percentile of delivery days per state.

    Each order counts once. Quantiles come from mergeable sketches
    (``percentile_approx``), so a state holding most orders is summarised
    map-side before the shuffle.
    """
    per_order = (
        fct.where("customer_state IS NOT NULL AND delivery_days IS NOT NULL")
        .select("customer_state", "order_id", "delivery_days")
        .dropDuplicates(["customer_state", "order_id"])
    )
    return (
        per_order.groupBy("customer_state")
        .agg(
            sql("count(1)", "delivered_orders"),
            sql(
                f"percentile_approx(delivery_days, array(0.5D, 0.9D), {QUANTILE_ACCURACY})", "_q"
            ),
        )
        .select(
            "customer_state",
            "delivered_orders",
            sql("_q[0]", "median_delivery_days"),
            sql("_q[1]", "p90_delivery_days"),
        )
    )


def customer_cohort_retention(fct: DataFrame) -> DataFrame:
    """Share of each first-purchase month's people who order again in later months.

    ``cohort_month`` is a person's first purchase month; for every later month
    offset ``months_since_first`` (0 is the cohort month itself),
    ``active_customers`` counts the cohort's people with an order in that month
    and ``retention_rate`` divides it by ``cohort_size``. People are reduced to
    distinct (person, month) pairs map-side first, so one very active person
    costs at most one row per calendar month; the first month per person is a
    window over those few rows.
    """
    person_months = (
        fct.where("customer_unique_id IS NOT NULL")
        .select("customer_unique_id", sql("trunc(order_purchase_date, 'MM')", "_month"))
        .distinct()
    )
    first = Window.partitionBy("customer_unique_id")
    with_cohort = person_months.select(
        "_month", F.min("_month").over(first).alias("_cohort")
    )
    active = with_cohort.groupBy("_cohort", "_month").agg(sql("count(1)", "active_customers"))
    sizes = active.where("_cohort = _month").select(
        "_cohort", sql("active_customers", "cohort_size")
    )
    return active.join(sizes, on="_cohort").select(
        sql("date_format(_cohort, 'yyyy-MM')", "cohort_month"),
        sql("CAST(months_between(_month, _cohort) AS INT)", "months_since_first"),
        "cohort_size",
        "active_customers",
        null_safe_ratio("active_customers", "cohort_size", "retention_rate"),
    )


# Delay thresholds, in days after the promised date, of the lateness buckets.
LATE_THRESHOLDS_DAYS = (1, 3, 7)


def late_delivery_by_seller_state(fct: DataFrame) -> DataFrame:
    """Per seller state: delivered orders, late ones, and how late.

    Over delivered rows with a seller state; each (seller state, order) counts
    once, so an order shipped from two states counts in both. ``late_orders``
    arrived after the estimate; ``late_over_<n>_days`` more than n days after
    it; ``avg_days_late`` is the mean delay of the late orders.
    """
    per_order = (
        fct.where("seller_state IS NOT NULL AND delivery_days IS NOT NULL")
        .select(
            "seller_state",
            "order_id",
            sql("delivery_days - estimated_delivery_days", "_delay"),
            "is_on_time",
        )
        .dropDuplicates(["seller_state", "order_id"])
    )
    buckets = [
        sql(f"count_if(_delay > {n})", f"late_over_{n}_days") for n in LATE_THRESHOLDS_DAYS
    ]
    return per_order.groupBy("seller_state").agg(
        sql("count(1)", "delivered_orders"),
        sql("count_if(NOT is_on_time AND _delay IS NOT NULL)", "late_orders"),
        *buckets,
        sql("avg(CASE WHEN NOT is_on_time THEN _delay END)", "avg_days_late"),
    )


def freight_share_by_category(fct: DataFrame) -> DataFrame:
    """Per translated category and purchase month: freight, item value and the share of freight.

    Items without a value (price or freight unknown) count in neither sum. A share
    above 0.5 means that shipping costs more than the goods.
    """
    return (
        fct.where("product_category_name_english IS NOT NULL")
        .groupBy("product_category_name_english", sql("date_format(order_purchase_date, 'yyyy-MM')", "year_month"))
        .agg(
            sql("sum(CASE WHEN total_item_value IS NOT NULL THEN freight_value END)", "total_freight"),
            sql("sum(total_item_value)", "total_revenue"),
        )
        .select("*", sql("total_freight / nullif(total_revenue, 0)", "freight_share"))
    )


def repeat_purchase_interval(fct: DataFrame) -> DataFrame:
    """Per customer state: intervals between a person's consecutive orders, in days.

    An interval belongs to the state of its later order. Equal intervals are
    counted before the exact quantiles are taken, so a state with most of the
    people brings one row per different number of seconds, not one per order.
    """
    orders = (
        fct.where("customer_unique_id IS NOT NULL")
        .select("order_id", "customer_unique_id", "customer_state", "order_purchase_timestamp")
        .dropDuplicates(["order_id"])
    )
    seconds = wallclock_seconds("order_purchase_timestamp", "_at")
    person = "PARTITION BY customer_unique_id ORDER BY order_purchase_timestamp, order_id"
    gaps = (
        orders.select("*", seconds)
        .select("customer_state", sql(f"_at - lag(_at) OVER ({person})", "_seconds"))
        .where("_seconds IS NOT NULL AND customer_state IS NOT NULL")
        .groupBy("customer_state", "_seconds")
        .agg(sql("count(1)", "_n"))
    )
    return gaps.groupBy("customer_state").agg(
        sql("sum(_n)", "intervals"),
        sql("percentile(_seconds / 86400, 0.5, _n)", "median_days"),
        sql("percentile(_seconds / 86400, 0.9, _n)", "p90_days"),
    )


# Reference statements in DuckDB SQL over the raw tables, used to test the
# exact analyses (the approximate ones are tested against exact counts).
def _sql(body: str, *models: str) -> str:
    from tidemart.plans.models import sql_over_models

    return sql_over_models(body, *models)


MONTHLY_REVENUE_GROWTH_SQL = _sql(
    """SELECT c.year_month, c.total_orders, c.total_revenue,
    p.total_orders AS prev_month_orders, p.total_revenue AS prev_month_revenue,
    (c.total_orders - p.total_orders)::DOUBLE / nullif(p.total_orders, 0) AS order_growth,
    (c.total_revenue - p.total_revenue) / nullif(p.total_revenue, 0) AS revenue_growth
FROM agg_monthly_orders c LEFT JOIN agg_monthly_orders p
    ON p.year_month = strftime(CAST(c.year_month || '-01' AS DATE) - INTERVAL 1 MONTH, '%Y-%m')""",
    "agg_monthly_orders",
)

CATEGORY_MONTHLY_REVENUE_SQL = _sql(
    """SELECT product_category_name_english, strftime(order_purchase_date, '%Y-%m') AS year_month,
    count(DISTINCT order_id)::BIGINT AS total_orders, count(*)::BIGINT AS total_order_items,
    sum(total_item_value) AS total_revenue
FROM fact WHERE product_category_name_english IS NOT NULL GROUP BY 1, 2"""
)

STATE_TO_STATE_SHIPPING_SQL = _sql(
    """SELECT seller_state, customer_state,
    count(DISTINCT order_id)::BIGINT AS total_orders, count(*)::BIGINT AS total_order_items,
    avg(freight_value) AS avg_freight_value, avg(delivery_days) AS avg_delivery_days
FROM fact WHERE seller_state IS NOT NULL AND customer_state IS NOT NULL GROUP BY 1, 2"""
)

REPEAT_CUSTOMERS_SQL = _sql(
    """SELECT customer_unique_id, count(DISTINCT order_id)::BIGINT AS total_orders,
    min(order_purchase_date) AS first_purchase_date, max(order_purchase_date) AS last_purchase_date,
    sum(total_item_value) AS total_spent
FROM fact WHERE customer_unique_id IS NOT NULL GROUP BY 1
HAVING count(DISTINCT order_id) >= 2"""
)

REVIEW_SCORE_BY_DELIVERY_OUTCOME_SQL = _sql(
    """SELECT CASE WHEN is_on_time THEN 'on_time'
        WHEN order_delivered_customer_date IS NOT NULL THEN 'late'
        ELSE 'undelivered' END AS outcome,
    count(DISTINCT order_id)::BIGINT AS total_orders, avg(review_score) AS avg_review_score
FROM fact GROUP BY 1"""
)

TOP_SELLERS_BY_REVENUE_SQL = _sql(
    """SELECT seller_id, seller_state, seller_city, total_orders, total_revenue
FROM dim_seller ORDER BY total_revenue DESC NULLS FIRST, seller_id ASC NULLS LAST LIMIT 20""",
    "dim_seller",
)

SELLER_ON_TIME_PERFORMANCE_SQL = _sql(
    """SELECT seller_id, count(DISTINCT order_id)::BIGINT AS total_orders,
    count(DISTINCT CASE WHEN order_delivered_customer_date IS NOT NULL THEN order_id END)::BIGINT
        AS delivered_orders,
    count(DISTINCT CASE WHEN is_on_time THEN order_id END)::BIGINT AS on_time_orders,
    count(DISTINCT CASE WHEN is_on_time THEN order_id END)::DOUBLE
        / nullif(count(DISTINCT CASE WHEN order_delivered_customer_date IS NOT NULL
            THEN order_id END), 0) AS on_time_share
FROM fact WHERE seller_id IS NOT NULL GROUP BY 1"""
)

STATE_MONTHLY_ORDERS_SQL = _sql(
    """SELECT customer_state, strftime(order_purchase_date, '%Y-%m') AS year_month,
    count(DISTINCT order_id)::BIGINT AS total_orders, sum(total_item_value) AS total_revenue
FROM fact WHERE customer_state IS NOT NULL GROUP BY 1, 2"""
)

INSTALLMENTS_BY_PAYMENT_TYPE_SQL = """SELECT payment_type, payment_installments,
    count(*)::BIGINT AS payments, sum(payment_value) AS total_value, avg(payment_value) AS avg_value
FROM (SELECT DISTINCT * FROM order_payments) GROUP BY 1, 2"""

ORDER_STATUS_SUMMARY_SQL = """SELECT order_status, count(DISTINCT order_id)::BIGINT AS total_orders,
    count(DISTINCT order_id)::DOUBLE / sum(count(DISTINCT order_id)) OVER () AS order_share
FROM shop_orders GROUP BY 1"""

CUSTOMER_COHORT_RETENTION_SQL = _sql(
    """, person_months AS (
    SELECT DISTINCT customer_unique_id, date_trunc('month', order_purchase_date) AS m
    FROM fact WHERE customer_unique_id IS NOT NULL
), cohorts AS (
    SELECT customer_unique_id, min(m) AS cohort FROM person_months GROUP BY 1
), active AS (
    SELECT c.cohort, p.m, count(*) AS active_customers
    FROM person_months p JOIN cohorts c USING (customer_unique_id) GROUP BY 1, 2
)
SELECT strftime(a.cohort, '%Y-%m') AS cohort_month,
    CAST(date_diff('month', a.cohort, a.m) AS INTEGER) AS months_since_first,
    s.active_customers::BIGINT AS cohort_size,
    a.active_customers::BIGINT AS active_customers,
    a.active_customers::DOUBLE / s.active_customers AS retention_rate
FROM active a JOIN active s ON s.cohort = a.cohort AND s.m = s.cohort"""
)

LATE_DELIVERY_BY_SELLER_STATE_SQL = _sql(
    """SELECT seller_state, count(*)::BIGINT AS delivered_orders,
    count_if(NOT is_on_time AND delay IS NOT NULL)::BIGINT AS late_orders,
    count_if(delay > 1)::BIGINT AS late_over_1_days,
    count_if(delay > 3)::BIGINT AS late_over_3_days,
    count_if(delay > 7)::BIGINT AS late_over_7_days,
    avg(CASE WHEN NOT is_on_time THEN delay END) AS avg_days_late
FROM (SELECT DISTINCT ON (seller_state, order_id) seller_state, order_id,
        delivery_days - estimated_delivery_days AS delay, is_on_time
      FROM fact WHERE seller_state IS NOT NULL AND delivery_days IS NOT NULL)
GROUP BY 1"""
)

FREIGHT_SHARE_BY_CATEGORY_SQL = _sql(
    """SELECT product_category_name_english, strftime(order_purchase_date, '%Y-%m') AS year_month,
    sum(freight_value) FILTER (total_item_value IS NOT NULL) AS total_freight,
    sum(total_item_value) AS total_revenue,
    total_freight / nullif(total_revenue, 0) AS freight_share
FROM fact WHERE product_category_name_english IS NOT NULL GROUP BY 1, 2"""
)

REPEAT_PURCHASE_INTERVAL_SQL = _sql(
    """SELECT customer_state, count(*)::BIGINT AS intervals,
    quantile_cont(days, 0.5) AS median_days, quantile_cont(days, 0.9) AS p90_days
FROM (SELECT customer_state, epoch(order_purchase_timestamp - lag(order_purchase_timestamp) OVER (
        PARTITION BY customer_unique_id ORDER BY order_purchase_timestamp, order_id)) / 86400 AS days
      FROM (SELECT DISTINCT ON (order_id) * FROM fact WHERE customer_unique_id IS NOT NULL))
WHERE days IS NOT NULL AND customer_state IS NOT NULL GROUP BY 1"""
)
