"""Products sorted into classes by their part in total revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemart.functions.columns import sql
from tidemart.operators.running import with_running_total
from tidemart.plans.models import sql_over_models

# Percent of all revenue ahead of a product from which it is no longer in class A, or B.
CLASS_ENDS = (80, 95)


def product_abc_classes(fct: DataFrame) -> DataFrame:
    """``product_id, total_revenue, revenue_rank, cumulative_share, abc_class`` of every product sold.

    Products are ranked by revenue, ties by id. Class A holds the first 80% of all
    revenue, B the next 15%, C the rest. Sums are whole cents, so that rounding
    never decides. Without any revenue all products are in C and have no share.
    """
    cents = "greatest(coalesce(CAST(round(sum(price), 2) * 100 AS DECIMAL(38, 0)), 0), 0)"
    revenue = fct.where("product_id IS NOT NULL").groupBy("product_id").agg(sql(cents, "cents"))
    ranked = with_running_total(revenue, "cents", F.desc("cents"), F.asc("product_id"))
    total = ranked.select(F.sum("cents")).scalar()
    a_end, b_end = CLASS_ENDS
    return ranked.select("*", total.alias("total")).select(
        "product_id",
        sql("CAST(cents AS DOUBLE) / 100", "total_revenue"),
        sql("CAST(place AS BIGINT)", "revenue_rank"),
        sql("try_divide(CAST(before + cents AS DOUBLE), CAST(total AS DOUBLE))", "cumulative_share"),
        sql(f"CASE WHEN total = 0 THEN 'C' WHEN 100 * before < {a_end} * total THEN 'A' WHEN 100 * before < {b_end} * total THEN 'B' ELSE 'C' END", "abc_class"),
    )


# Reference statement in DuckDB SQL over the raw tables.
PRODUCT_ABC_CLASSES_SQL = sql_over_models(""", revenue AS (
    SELECT product_id, greatest(coalesce(round(round(sum(price), 2) * 100), 0), 0)::HUGEINT AS cents
    FROM fact WHERE product_id IS NOT NULL GROUP BY 1
), ranked AS (
    SELECT *, row_number() OVER w AS place, sum(cents) OVER w AS upto, sum(cents) OVER () AS total
    FROM revenue WINDOW w AS (ORDER BY cents DESC, product_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT product_id, cents::DOUBLE / 100 AS total_revenue, place AS revenue_rank,
    CASE WHEN total > 0 THEN upto::DOUBLE / total::DOUBLE END AS cumulative_share,
    CASE WHEN total = 0 THEN 'C' WHEN 100 * (upto - cents) < 80 * total THEN 'A'
        WHEN 100 * (upto - cents) < 95 * total THEN 'B' ELSE 'C' END AS abc_class
FROM ranked""")
