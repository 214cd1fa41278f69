"""Customers per period, unusual days, review drivers and city spellings against exact or plain versions."""

from __future__ import annotations

import math
import os
import unicodedata

import numpy as np
import pytest

from tests.conftest import assert_same_rows, duck_for
from tidemart import jobs
from tidemart.plans import anomalies, assortment, cities, comments, forecast, proximity, reviews
from tidemart.plans.models import sql_over_models


def test_people_of_every_period_are_within_three_percent(spark, sf01):
    exact = duck_for(sf01).execute(sql_over_models("""
        SELECT a.m, b.m, (SELECT count(DISTINCT customer_unique_id) FROM fact WHERE strftime(order_purchase_date, '%Y-%m') BETWEEN a.m AND b.m)
        FROM (SELECT DISTINCT strftime(order_purchase_date, '%Y-%m') AS m FROM fact) a,
            (SELECT DISTINCT strftime(order_purchase_date, '%Y-%m') AS m FROM fact) b WHERE a.m <= b.m""")).fetchall()
    found = {tuple(r)[:2]: r[2] for r in jobs.unique_customers_any_period(spark, sf01).collect()}
    assert found.keys() == {(a, b) for a, b, _ in exact}
    assert all(abs(found[a, b] - n) <= 0.03 * n for a, b, n in exact)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_unusual_days_match_sql(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    assert_same_rows(jobs.unusual_order_days(spark, folder), duck_for(folder).execute(anomalies.UNUSUAL_ORDER_DAYS_SQL).fetchall())


def test_a_peak_and_a_gap_are_found_and_weekends_are_not(spark):
    # Made-up orders: ten on weekdays, two on weekend days, but for one peak and one day without any.
    special = {30: 60, 44: 0}
    rows = [
        (f"{day}-{i}", "SP", day) for day in range(90) for i in range(special.get(day, 2 if day % 7 > 4 else 10))
    ]
    fct = spark.createDataFrame(rows, "order_id string, customer_state string, day int").selectExpr(
        "order_id", "customer_state", "date_add(DATE '2024-01-01', day) AS order_purchase_date"
    )
    found = {(r["order_date"].toordinal(), r["total_orders"], r["expected_orders"]) for r in anomalies.unusual_order_days(fct).collect()}
    start = __import__("datetime").date(2024, 1, 1).toordinal()
    assert {(day - start, n, usual) for day, n, usual in found} == {(30, 60, 10.0)}
    busier = fct.union(fct.selectExpr("concat('x', order_id)", "customer_state", "order_purchase_date")).union(
        fct.selectExpr("concat('y', order_id)", "customer_state", "order_purchase_date"))
    assert {r["order_date"].toordinal() - start for r in anomalies.unusual_order_days(busier).collect()} == {30, 44}


def test_review_drivers_equal_a_direct_solution(spark, sf01):
    rows = reviews.order_observations(jobs.fct_orders(spark, sf01)).toPandas()
    design = np.column_stack((np.ones(len(rows)), rows[list(reviews.TERMS)]))
    score = rows["review_score"].to_numpy()
    want = np.linalg.lstsq(design, score, rcond=None)[0]
    variance = ((score - design @ want) ** 2).sum() / (len(rows) - 4)
    errors = np.sqrt(np.diag(np.linalg.inv(design.T @ design)) * variance)
    found = jobs.review_drivers(spark, sf01).collect()
    assert [r["term"] for r in found] == ["intercept", *reviews.TERMS] and {r["total_orders"] for r in found} == {len(rows)}
    assert np.allclose([r["coefficient"] for r in found], want, rtol=1e-7) and np.allclose([r["std_error"] for r in found], errors, rtol=1e-7)


def test_review_drivers_are_null_when_undetermined(spark):
    schema = "review_score double, delay_days double, freight_value double, price double"
    for rows in ([], [(5.0, 1.0, 2.0, 3.0)] * 9, [(float(i % 5), float(i), 2.0 * i + 1, float(i * i)) for i in range(20)]):
        found = reviews.review_drivers(spark.createDataFrame(rows, schema)).collect()
        assert [(r["coefficient"], r["std_error"], r["total_orders"]) for r in found] == [(None, None, len(rows))] * 4
    exact = [(1.0, 0.0, 0.0, 0.0), (2.0, 1.0, 0.0, 0.0), (4.0, 0.0, 1.0, 0.0), (1.5, 0.0, 0.0, 1.0)]
    found = reviews.review_drivers(spark.createDataFrame(exact, schema)).collect()
    assert all(math.isclose(r["coefficient"], c, abs_tol=1e-9) for r, c in zip(found, (1, 1, 3, 0.5))) and found[0]["std_error"] is None


def test_city_spellings_are_grouped_and_other_cities_kept_apart(spark):
    # Made-up places: spellings and typing errors of one city, its namesake elsewhere, and a near name with other prefixes.
    rows = [("SP", "São Paulo", "1"), ("SP", "sao  paulo ", "2"), ("SP", "SAO PAULO", "3"), ("SP", "sao pauo", "1"), ("SP", "sao puo", "1")]
    rows += [("RJ", "sao pauo", "9"), ("SP", "Bauru", "7"), ("SP", "Bauro", "8"), ("SP", "Itu", None), ("SP", "Itú", None)]
    rows += [(None, "x", "1"), ("SP", None, "1"), ("SP", "São Paulo", "1")]
    found = {(r["state"], r["city"]): (r["total_rows"], r["city_name"]) for r in
             cities.city_spelling_variants(spark.createDataFrame(rows, "state string, city string, prefix string")).collect()}
    assert found == {
        ("SP", "São Paulo"): (2, "sao paulo"), ("SP", "sao  paulo "): (1, "sao paulo"), ("SP", "SAO PAULO"): (1, "sao paulo"),
        ("SP", "sao pauo"): (1, "sao paulo"), ("SP", "sao puo"): (1, "sao paulo"), ("RJ", "sao pauo"): (1, "sao pauo"),
        ("SP", "Bauru"): (1, "bauru"), ("SP", "Bauro"): (1, "bauro"), ("SP", "Itu"): (1, "itu"), ("SP", "Itú"): (1, "itu"),
    }


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_nearest_sellers_match_a_comparison_of_all(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    assert_same_rows(jobs.nearer_seller_options(spark, folder), duck_for(folder).execute(proximity.NEARER_SELLER_OPTIONS_SQL).fetchall())


def test_compared_pairs_of_places_and_sellers_are_never_sorted(spark, monkeypatch):
    stored, stage = [], proximity.stage_parquet
    monkeypatch.setattr(proximity, "stage_parquet", lambda df, label: stored.append(df) or stage(df, label))
    place = ["'a' AS category", "CAST(id AS STRING) AS zip", "id / 100D AS lat", "id / 50D AS lng"]
    towns = spark.range(40).selectExpr(*place)
    found = proximity.nearest_sellers(towns, towns.selectExpr("*", "zip AS seller_id"))
    assert found.where("zip = nearest_seller_id AND nearest_distance_km = 0").count() == 40
    plans = [df._jdf.queryExecution().executedPlan().toString() for df in stored]
    assert len(plans) > 1 and not any("min(struct(km" in plan for plan in plans)


def test_nearest_seller_across_the_date_line_and_at_equal_distance(spark):
    schema = "category string, zip string, lat double, lng double"
    wanted = spark.createDataFrame([("a", "1", 0.0, 179.9), ("a", "2", 80.0, 0.0), ("b", "1", 0.0, 179.9), ("c", "9", 0.0, 0.0)], schema)
    offers = [("a", "5", 0.0, -179.9, "s3"), ("a", "5", 0.0, -179.9, "s2"), ("a", "6", 0.0, 179.0, "s1"), ("b", "7", 10.0, -10.0, "s4")]
    found = proximity.nearest_sellers(wanted, spark.createDataFrame(offers, schema + ", seller_id string"))
    assert {(r["category"], r["zip"]): r["nearest_seller_id"] for r in found.collect()} == {("a", "1"): "s2", ("a", "2"): "s1", ("b", "1"): "s4"}


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_forecast_beats_repeating_the_last_month(spark, data_root, scale):
    monthly = forecast.monthly_category_revenue(jobs.fct_orders(spark, os.path.join(data_root, scale)))
    errors = forecast.forecast_errors(monthly).first()
    assert errors["forecast_error"] < errors["repeat_error"]
    rows = forecast.named_months(forecast.revenue_forecast(monthly)).collect()
    assert len(rows) == 3 * monthly.select("category").distinct().count() > 0
    assert all(r["forecast_revenue"] >= 0 and math.isfinite(r["forecast_revenue"]) for r in rows)


def test_forecast_of_a_steady_shop_and_of_one_without_a_full_month(spark):
    def rows(days):
        return spark.createDataFrame([(c, d, v) for d in days for c, v in (("a", 30.0), ("b", 10.0), ("c", -5.0))], "c string, d string, v double").selectExpr(
            "c AS product_category_name_english", "CAST(d AS DATE) AS order_purchase_date", "year(CAST(d AS DATE)) AS order_purchase_year",
            "month(CAST(d AS DATE)) AS order_purchase_month", "v AS total_item_value")

    steady = forecast.monthly_category_revenue(rows([f"2024-{m:02d}-28" for m in range(1, 12)] + ["2024-12-31"]))
    found = {tuple(r)[:2]: r[2] for r in forecast.named_months(forecast.revenue_forecast(steady)).collect()}
    assert found == pytest.approx({(c, f"2025-0{m}"): v for c, v in (("a", 26.25), ("b", 8.75), ("c", 0.0)) for m in (1, 2, 3)})
    short = forecast.monthly_category_revenue(rows(["2024-05-03"]))
    found = forecast.named_months(forecast.revenue_forecast(short)).collect()
    assert {(r["year_month"], r["forecast_revenue"]) for r in found} == {("2024-05", 0.0), ("2024-06", 0.0), ("2024-07", 0.0)}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_product_classes_match_sql(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    assert_same_rows(jobs.product_abc_classes(spark, folder), duck_for(folder).execute(assortment.PRODUCT_ABC_CLASSES_SQL).fetchall())


def test_products_without_revenue_are_in_the_last_class(spark):
    rows = spark.createDataFrame([("a", None), ("b", -3.0), (None, 5.0)], "product_id string, price double")
    found = assortment.product_abc_classes(rows).orderBy("revenue_rank").collect()
    assert [tuple(r) for r in found] == [("a", 0.0, 1, None, "C"), ("b", 0.0, 2, None, "C")]


def test_review_words_equal_a_count_by_hand(spark, sf001):
    made_up = [("x", "o", 5, "Não, NAO!", None), ("y", "o", 1, None, "bom2bom ß_É"), ("z", "o", None, "bom", "bom"), ("w", "o", 3, " ", "12")]
    reviews_of = duck_for(sf001).execute("SELECT review_id, order_id, review_score, review_comment_title, review_comment_message FROM order_reviews").fetchall()
    schema = "review_id string, order_id string, review_score int, review_comment_title string, review_comment_message string"
    for rows in (made_up, reviews_of):
        by_review = []
        for _, _, score, *texts in rows:
            plain = [unicodedata.normalize("NFD", t or "") for t in texts]
            plain = ["".join(c for c in t if unicodedata.category(c)[0] != "M").lower() for t in plain]
            words = {w for t in plain for w in "".join(c if unicodedata.category(c)[0] == "L" else " " for c in t).split()}
            if words and score is not None:
                by_review.append((score, words))
        want = {}
        for word in set().union(*(w for _, w in by_review)):
            inside, outside = [s for s, w in by_review if word in w], [s for s, w in by_review if word not in w]
            mean = sum(inside) / len(inside)
            want[word] = (len(inside), mean, mean - sum(outside) / len(outside) if outside else None)
        found = {r[0]: tuple(r)[1:] for r in comments.review_word_effects(spark.createDataFrame(rows, schema)).collect()}
        assert found.keys() == want.keys() and all(found[w] == pytest.approx(want[w]) for w in want)
