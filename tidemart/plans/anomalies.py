"""Days on which a customer state had far more or fewer orders than its weekday pattern suggests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemart.functions.columns import sql
from tidemart.plans.models import sql_over_models

WEEKS = (-4, -3, -2, -1, 1, 2, 3, 4)
LEAST_DEVIATION = 4.0


def _median_sql(values: str) -> str:
    """SQL text of the median of a sorted array; NULL for an empty one."""
    return f"(get({values}, CAST((size({values}) - 1) div 2 AS INT)) + get({values}, CAST(size({values}) div 2 AS INT))) / 2.0D"


def unusual_order_days(fct: DataFrame) -> DataFrame:
    """``customer_state, order_date, total_orders, expected_orders, deviation`` of unusual days.

    A day is compared with the same weekday up to four weeks before and after, as
    far as the data goes. Their median is expected, and their median distance from
    it, or for small numbers the square root, is the usual spread; neither is moved
    by one odd day among them. Days at least ``LEAST_DEVIATION`` spreads away are
    reported, quiet days without any order too.
    """
    orders = fct.where("customer_state IS NOT NULL AND order_purchase_date IS NOT NULL").groupBy(
        "customer_state", sql("order_purchase_date", "order_date")
    ).agg(sql("count(DISTINCT order_id)", "total_orders"))
    first, last = (orders.select(f("order_date")).scalar() for f in (F.min, F.max))
    calendar = orders.select("customer_state").distinct().select(
        "customer_state", F.explode(F.sequence(first, last)).alias("order_date")
    )
    daily = calendar.join(orders, ["customer_state", "order_date"], "left").fillna(0, "total_orders")
    by_day = "OVER (PARTITION BY customer_state ORDER BY order_date)"
    weeks = ", ".join(f"{'lag' if w < 0 else 'lead'}(total_orders, {7 * abs(w)}) {by_day}" for w in WEEKS)
    compared = (
        daily.select("*", sql(f"array_sort(filter(array({weeks}), n -> n IS NOT NULL))", "_weeks")).where("size(_weeks) > 0")
        .select("*", sql(_median_sql("_weeks"), "expected_orders"))
        .select("*", sql("array_sort(transform(_weeks, n -> abs(n - expected_orders)))", "_gaps"))
        .select("*", sql(f"greatest(1.0D, sqrt(expected_orders), 1.5D * {_median_sql('_gaps')})", "_spread"))
    )
    deviation = sql("(total_orders - expected_orders) / _spread", "deviation")
    return compared.select("customer_state", "order_date", "total_orders", "expected_orders", deviation).where(
        f"abs(deviation) >= {LEAST_DEVIATION}"
    )


# Reference statement in DuckDB SQL over the raw tables.
UNUSUAL_ORDER_DAYS_SQL = sql_over_models(""",
ordered AS (
    SELECT customer_state, order_purchase_date AS order_date, count(DISTINCT order_id)::BIGINT AS total_orders
    FROM fact WHERE customer_state IS NOT NULL GROUP BY 1, 2
),
daily AS (
    SELECT customer_state, order_date, coalesce(total_orders, 0) AS total_orders
    FROM (SELECT DISTINCT customer_state FROM ordered) CROSS JOIN
        (SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE AS order_date FROM ordered)
    LEFT JOIN ordered USING (customer_state, order_date)
),
compared AS (
    SELECT a.customer_state, a.order_date, a.total_orders, median(b.total_orders)::DOUBLE AS expected_orders,
        list(b.total_orders) AS weeks
    FROM daily a JOIN daily b ON a.customer_state = b.customer_state AND abs(a.order_date - b.order_date) IN (7, 14, 21, 28)
    GROUP BY 1, 2, 3
)
SELECT customer_state, order_date, total_orders, expected_orders, (total_orders - expected_orders) / greatest(1,
    sqrt(expected_orders), 1.5 * list_aggregate([abs(n - expected_orders) for n in weeks], 'median')) AS deviation
FROM compared WHERE abs(deviation) >= 4""")
