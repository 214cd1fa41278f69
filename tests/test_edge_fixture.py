"""Expected values of every model on the hand-built edge tables."""

from __future__ import annotations

import math

import pytest

from tests.fixtures import edge_sources
from tidemart.operators.quality import run_checks
from tidemart.plans import enrich, models, pipeline, reports


def approx_rows(rows):
    return [tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in rows]


@pytest.fixture(scope="module")
def built(spark):
    src = edge_sources(spark)
    enriched = enrich.enrich_orders(src).cache()
    stg = models.stg_orders(enriched)
    fct = models.fct_orders(stg).cache()
    return {"src": src, "enriched": enriched, "stg": stg, "fct": fct}


def test_row_counts(built):
    assert built["enriched"].count() == 7
    assert built["fct"].count() == 6
    assert built["fct"].select("order_item_key").distinct().count() == 6


def test_undated_order_is_dropped_and_itemless_order_kept(built):
    rows = {r["order_id"]: r for r in built["enriched"].collect()}
    assert "e5" not in rows
    e3 = rows["e3"]
    assert e3["order_item_id"] is None and e3["product_id"] is None
    assert e3["total_item_value"] is None and e3["payment_type"] is None
    assert e3["is_on_time"] is False


def test_durations_and_on_time(built):
    by_order = {r["order_id"]: r for r in built["fct"].collect()}
    assert by_order["e1"]["delivery_days"] == 2.5
    assert by_order["e1"]["estimated_delivery_days"] == 10.0
    assert by_order["e2"]["delivery_days"] == 10.25
    assert by_order["e2"]["is_on_time"] is False
    assert by_order["e4"]["is_on_time"] is True
    assert by_order["e3"]["delivery_days"] is None


def test_dominant_payment_ties_and_reviews(built):
    pays = {r["order_id"]: (r["payment_type"], r["payment_value"]) for r in built["fct"].collect()}
    assert pays["e1"] == ("credit_card", 45.0)
    assert pays["e2"] == ("boleto", 22.0)
    scores = {r["order_id"]: r["review_score"] for r in built["fct"].collect()}
    assert scores["e1"] == 4.5 and scores["e2"] == 1.0 and scores["e4"] is None


def test_dim_product(built):
    rows = models.dim_product(built["stg"]).orderBy("product_category_name_english").collect()
    assert approx_rows(rows) == approx_rows(
        [("alpha", "cat_a", 1, 2, 20.0, 10.0, 4.5), ("beta", "cat_b", 2, 3, 110.0, 110 / 3, 6.5 / 3)]
    )


def test_dim_customer(built):
    rows = models.dim_customer(built["stg"]).orderBy("customer_state").collect()
    assert approx_rows(rows) == approx_rows(
        [("AA", "north", 1, 3, 168.0, 28.0, 3.1, 32 / 6), ("BB", "south", 1, 1, None, None, None, None)]
    )


def test_dim_seller(built):
    rows = models.dim_seller(built["stg"]).orderBy("seller_id").collect()
    assert approx_rows(rows) == approx_rows(
        [
            ("s1", "AA", "east", 2, 3, 40.0, 40 / 3, 4.5, 3.0),
            ("s2", "BB", "west", 2, 3, 110.0, 110 / 3, 6.5 / 3, 23 / 3),
        ]
    )


def test_dim_date(built):
    rows = models.dim_date(built["stg"]).orderBy("date_key").collect()
    assert [r["day_of_week"] for r in rows] == [1, 6, 0, 4]
    assert [r["is_weekend"] for r in rows] == [False, True, True, False]
    assert rows[0]["day_name"] == "Monday   " and rows[0]["month_name"] == "January  "
    assert all(len(r["day_name"]) == 9 and len(r["month_name"]) == 9 for r in rows)
    assert rows[2]["year_month"] == "2018-02"


def test_agg_monthly_orders(built):
    rows = models.agg_monthly_orders(built["fct"]).orderBy("year_month").collect()
    assert approx_rows(rows) == approx_rows(
        [
            (2018, 1, "2018-01", 2, 4, 104.0, 26.0, 3.625, 4.4375, 3, 1.5),
            (2018, 2, "2018-02", 1, 1, None, None, None, None, 0, 0.0),
            (2018, 3, "2018-03", 1, 1, 20.0, 20.0, None, 4.0, 1, 1.0),
        ]
    )


def test_agg_category_performance(built):
    rows = models.agg_category_performance(built["fct"]).orderBy("product_category_name_english").collect()
    assert approx_rows(rows) == approx_rows(
        [("alpha", 1, 2, 24.0, 12.0, 4.5, 2.5, 2.0), ("beta", 2, 2, 80.0, 40.0, 2.75, 6.375, 0.5)]
    )


def test_agg_delivery_performance(built):
    rows = models.agg_delivery_performance(built["fct"]).collect()
    assert approx_rows(rows) == approx_rows([("AA", 3, 4.35, 8.8, -4.45, 4, 4 / 3, 3.625)])


def test_agg_payment_analysis(built):
    rows = models.agg_payment_analysis(built["fct"]).orderBy("payment_type").collect()
    assert approx_rows(rows) == approx_rows(
        [("boleto", 1, 1, 22.0, 22.0, 1.0), ("credit_card", 2, 4, 155.0, 38.75, 4.5)]
    )


def test_kpis_and_shares(built):
    monthly = models.agg_monthly_orders(built["fct"])
    delivery = models.agg_delivery_performance(built["fct"])
    kpi = reports.kpi_summary(monthly, delivery).first()
    assert kpi["total_orders"] == 4 and kpi["total_revenue"] == 124.0
    assert kpi["avg_item_value"] == 23.0
    assert math.isclose(kpi["avg_delivery_days"], 4.35)
    assert math.isclose(kpi["on_time_rate_pct"], 400 / 3)
    shares = {
        r["payment_type"]: r["order_share"]
        for r in reports.payment_share(models.agg_payment_analysis(built["fct"])).collect()
    }
    assert math.isclose(shares["credit_card"], 2 / 3) and math.isclose(shares["boleto"], 1 / 3)


def test_check_suite_warns_twice(built):
    stg, fct = built["stg"], built["fct"]
    modelled = {"stg_orders": stg, "fct_orders": fct}
    modelled.update({name: build(stg) for name, build in pipeline.DIMENSIONS.items()})
    modelled.update({name: build(fct) for name, build in pipeline.MARTS.items()})
    report = run_checks(modelled).collect()
    assert len(report) == 27
    statuses = sorted(r["status"] for r in report)
    assert statuses.count("pass") == 25 and statuses.count("warn") == 2
    warned = {(r["model"], r["target"]) for r in report if r["status"] == "warn"}
    assert warned == {("stg_orders", "total_item_value"), ("fct_orders", "total_item_value")}
