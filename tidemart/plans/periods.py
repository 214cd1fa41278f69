"""Different customers over any run of months, from one small stored summary per month."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Registers of a sketch as a power of two: 64 KB a month and a standard error of 0.4%.
SKETCH_SIZE = 16


def monthly_customer_sketches(fct: DataFrame) -> DataFrame:
    """Columns ``year_month, people``: a distinct-count sketch of each purchase month's known people."""
    month = F.date_format("order_purchase_date", "yyyy-MM").alias("year_month")
    return fct.where("order_purchase_date IS NOT NULL").groupBy(month).agg(
        F.hll_sketch_agg("customer_unique_id", SKETCH_SIZE).alias("people")
    )


def unique_customers_any_period(sketches: DataFrame) -> DataFrame:
    """Estimated people per pair of months, ``first_month`` to ``last_month``, both included.

    Reads nothing but the monthly sketches, which can be merged: someone who
    ordered in several months counts once. There is a row per pair of months with orders.
    """
    firsts, lasts = sketches.select(F.col("year_month").alias("first_month")), sketches.select(F.col("year_month").alias("last_month"))
    periods = firsts.join(lasts, F.col("first_month") <= F.col("last_month"))
    inside = F.col("year_month").between(F.col("first_month"), F.col("last_month"))
    merged = periods.join(sketches, inside).groupBy("first_month", "last_month").agg(F.hll_union_agg("people").alias("people"))
    estimate = F.hll_sketch_estimate("people").cast("double").alias("unique_customers_estimate")
    return merged.select("first_month", "last_month", estimate)
