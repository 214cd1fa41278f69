"""Refreshing stored tables month by month gives the same tables as building everything."""

from __future__ import annotations

import glob
import os
import tempfile

from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, duck_for
from tidemart.plans import enrich, models, monthly_refresh
from tidemart.sources.raw import read_sources


def _files(target):
    """Change times of the stored month files."""
    paths = glob.glob(f"{target}/*/order_purchase_year=*/*/*.parquet")
    return {p: os.stat(p).st_mtime_ns for p in paths}


def _month(path):
    return tuple(int(part.split("=")[1]) for part in path.split("/")[-3:-1])


def test_only_changed_months_are_rewritten(spark, sf001):
    target, sources = tempfile.mkdtemp(prefix="refresh-"), read_sources(spark, sf001)
    # A made-up earlier state: the orders of May 2018 not yet there, a month since cleared, one late delivery unknown.
    extra = sources.shop_orders.where("order_purchase_timestamp LIKE '2018-03%'").withColumn(
        "order_purchase_timestamp", F.regexp_replace("order_purchase_timestamp", "^2018-03", "2015-03")
    ).withColumn("order_id", F.concat(F.lit("x"), "order_id"))
    late = sources.shop_orders.where("order_purchase_timestamp LIKE '2017-11%' AND order_delivered_customer_date IS NOT NULL").first()
    known = F.when(F.col("order_id") != late["order_id"], F.col("order_delivered_customer_date"))
    earlier = sources.shop_orders.where("coalesce(order_purchase_timestamp, '') NOT LIKE '2018-05%'").withColumn(
        "order_delivered_customer_date", known
    )
    first = monthly_refresh.refresh_changed_months(spark, sources.replace(shop_orders=earlier.union(extra)), target)
    assert {r["action"] for r in first.collect()} == {"rebuilt"} and first.where("year_month = '2015-03'").count() == 1
    before = _files(target)

    second = {r["year_month"]: r["action"] for r in monthly_refresh.refresh_changed_months(spark, sources, target).collect()}
    assert {m for m, action in second.items() if action == "rebuilt"} == {"2017-11", "2018-05"} and "2015-03" not in second
    after = _files(target)
    untouched = {p: t for p, t in before.items() if _month(p) not in {(2017, 11), (2018, 5), (2015, 3)}}
    assert untouched and untouched.items() <= after.items()

    duck = duck_for(sf001)
    assert_same_rows(monthly_refresh.read_by_month(spark, target, "orders_enriched"), duck.execute(enrich.ENRICH_ORDERS_SQL).fetchall())
    assert_same_rows(monthly_refresh.read_by_month(spark, target, "fct_orders"), duck.execute(models.FCT_ORDERS_SQL).fetchall())
    for name in ("dim_customer", "agg_monthly_orders", "agg_delivery_performance"):
        assert_same_rows(spark.read.parquet(f"{target}/{name}"), duck.execute(getattr(models, f"{name.upper()}_SQL")).fetchall())

    third = monthly_refresh.refresh_changed_months(spark, sources, target)
    assert {r["action"] for r in third.collect()} == {"kept"} and _files(target) == after


def test_a_refresh_joins_the_raw_tables_once(spark, sf001, monkeypatch):
    joined, enrich_orders = [], enrich.enrich_orders
    monkeypatch.setattr(enrich, "enrich_orders", lambda sources: joined.append(sources) or enrich_orders(sources))
    monthly_refresh.refresh_changed_months(spark, read_sources(spark, sf001), tempfile.mkdtemp(prefix="refresh-"))
    assert len(joined) == 1


def test_digest_sees_a_value_that_moves_to_the_next_column(spark, sf001):
    rows = enrich.enrich_orders(read_sources(spark, sf001)).where("customer_city IS NOT NULL").limit(1)
    moved = rows.withColumn("customer_state", F.col("customer_city")).withColumn("customer_city", F.lit(None).cast("string"))
    only_city = rows.withColumn("customer_state", F.lit(None).cast("string"))
    assert monthly_refresh.month_digests(moved).collect() != monthly_refresh.month_digests(only_city).collect()
