"""Column functions and the CSV reader, on rows the tests build."""

from __future__ import annotations

import datetime as dt
import hashlib
import os
import tempfile

from pyspark.sql import functions as F

from tidemart import jobs
from tidemart.functions.keys import NULL_KEY_PART, surrogate_key
from tidemart.functions.timestamps import days_between, on_time, parse_order_time
from tidemart.plans import enrich, models
from tidemart.sources.raw import read_csv_sources


def test_parse_order_time_accepts_only_the_export_layout(spark):
    texts = [
        ("2017-10-02 10:56:33", dt.datetime(2017, 10, 2, 10, 56, 33)),
        ("2017-02-30 10:00:00", None),
        ("0000-00-00 00:00:00", None),
        ("2017-13-40 99:00:00", None),
        ("2017-10-02", None),
        ("2017-10-02T10:56:33", None),
        (" 2017-10-02 10:56:33", None),
        ("2017-10-02 10:56:33\n", None),
        ("2017-10-02 10:56:33 ", None),
        ("31/12/2017 10:00", None),
        ("NaN", None),
        ("", None),
        (None, None),
    ]
    df = spark.createDataFrame([(t,) for t, _ in texts], "s string")
    got = [r[0] for r in df.select(parse_order_time("s")).collect()]
    assert got == [want for _, want in texts]


def test_durations_ignore_the_session_time_zone(spark):
    # 2017-10-15 00:00 did not exist in Sao Paulo (clocks jumped to 01:00).
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        df = spark.createDataFrame(
            [("2017-10-14 12:00:00", "2017-10-15 00:30:00", "2017-10-16 12:00:00")], "a string, b string, c string"
        ).select(parse_order_time("a", "a"), parse_order_time("b", "b"), parse_order_time("c", "c"))
        row = df.select(
            days_between("a", "b", "ab"), days_between("a", "c", "ac"), days_between("c", "a", "ca"),
            "b",
        ).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert row["ab"] == 12.5 / 24
    assert row["ac"] == 2.0
    assert row["ca"] == -2.0
    assert row["b"] == dt.datetime(2017, 10, 15, 0, 30)


def test_on_time_is_false_for_missing_times(spark):
    df = spark.createDataFrame(
        [
            (dt.datetime(2018, 1, 1), dt.datetime(2018, 1, 1)),
            (dt.datetime(2018, 1, 1, 0, 0, 1), dt.datetime(2018, 1, 1)),
            (None, dt.datetime(2018, 1, 1)),
            (dt.datetime(2018, 1, 1), None),
        ],
        "d timestamp_ntz, e timestamp_ntz",
    )
    assert [r[0] for r in df.select(on_time("d", "e")).collect()] == [True, False, False, False]


def test_surrogate_key_marks_nulls(spark):
    df = spark.createDataFrame([("q7", 3), ("o", None)], "a string, b int")
    keys = [r[0] for r in df.select(surrogate_key("a", "b")).collect()]
    assert keys == [hashlib.md5(t.encode()).hexdigest() for t in ("q7-3", f"o-{NULL_KEY_PART}")]


# Shop tables exported as CSV, made up for the test: an order of two items that
# came late, one without items, payment or review, a reordered header, a zip code
# with a leading zero and a message with a line break and a quote.
CSV_FILES = {
    "shop_orders": """order_status,order_id,customer_id,order_purchase_timestamp,order_approved_at,order_delivered_carrier_date,order_delivered_customer_date,order_estimated_delivery_date
delivered,late-tent,hiker,2018-03-01 06:00:00,2018-03-01 07:30:00,,2018-03-13 18:00:00,2018-03-09 00:00:00
shipped,no-items,baker,2018-04-20 12:00:00,,,,2018-05-02 00:00:00
""",
    "order_items": """order_id,order_item_id,product_id,seller_id,shipping_limit_date,price,freight_value
late-tent,1,tent,outdoor-shop,2018-03-04 00:00:00,250.5,40.25
late-tent,2,mug,outdoor-shop,2018-03-04 00:00:00,8,0
""",
    "products": """product_id,product_category_name,product_name_lenght,product_description_lenght,product_photos_qty,product_weight_g,product_length_cm,product_height_cm,product_width_cm
tent,acampamento,12,900,6,4200,70,20,20
mug,,,,,150,9,9,9
""",
    "buyers": """customer_id,customer_unique_id,customer_zip_code_prefix,customer_city,customer_state
hiker,ana,00731,vale alto,MG
baker,rui,88100,porto novo,SC
""",
    "sellers": """seller_id,seller_zip_code_prefix,seller_city,seller_state
outdoor-shop,40010,serra azul,BA
""",
    "order_payments": """order_id,payment_sequential,payment_type,payment_installments,payment_value
late-tent,1,voucher,1,98.75
late-tent,2,debit_card,1,200
""",
    "order_reviews": """review_id,order_id,review_score,review_comment_title,review_comment_message,review_creation_date,review_answer_timestamp
r-1,late-tent,2,"missed, the trip","It came ""soon"",
a week after we left",2018-03-14 00:00:00,2018-03-15 08:00:00
""",
    "category_translation": """product_category_name,product_category_name_english
acampamento,camping
""",
}


def test_csv_sources_end_to_end(spark):
    folder = tempfile.mkdtemp(prefix="csv-sources-")
    for name, text in CSV_FILES.items():
        file_name = "night_export.csv" if name == "shop_orders" else f"{name}.csv"
        with open(os.path.join(folder, file_name), "w") as handle:
            handle.write(text)
    sources = read_csv_sources(spark, folder, {"shop_orders": "night_export.csv"})
    review = sources.order_reviews.collect()
    assert [r["review_comment_message"] for r in review] == ['It came "soon",\na week after we left']
    assert {r["customer_zip_code_prefix"] for r in sources.buyers.collect()} == {"00731", "88100"}

    enriched = enrich.enrich_orders(sources)
    rows = {(r["order_id"], r["order_item_id"]): r for r in enriched.collect()}
    assert set(rows) == {("late-tent", 1), ("late-tent", 2), ("no-items", None)}
    tent, mug, bare = rows["late-tent", 1], rows["late-tent", 2], rows["no-items", None]
    assert (tent["delivery_days"], tent["estimated_delivery_days"], tent["is_on_time"]) == (12.5, 7.75, False)
    assert (tent["total_item_value"], mug["total_item_value"], bare["total_item_value"]) == (290.75, 8.0, None)
    assert (tent["product_category_name_english"], mug["product_category_name_english"]) == ("camping", None)
    assert (tent["payment_type"], tent["payment_value"], tent["review_score"]) == ("debit_card", 200.0, 2.0)
    assert (tent["customer_state"], tent["seller_state"], bare["customer_state"]) == ("MG", "BA", "SC")
    assert bare["order_purchase_date"] == dt.date(2018, 4, 20) and bare["delivery_days"] is None

    keys = {r[0] for r in models.fct_orders(models.stg_orders(enriched)).select("order_item_key").collect()}
    assert len(keys) == 3 and hashlib.md5(b"late-tent-2").hexdigest() in keys


def test_imported_exports_feed_other_jobs(spark, tmp_path):
    # The same made-up exports, with one place added.
    places = "geolocation_zip_code_prefix,geolocation_lat,geolocation_lng,geolocation_city,geolocation_state\n"
    for name, text in (CSV_FILES | {"zip_geolocation": places + "00731,-19.5,-44,vale alto,MG\n"}).items():
        (tmp_path / f"{name}.csv").write_text(text)
    profile = jobs.import_csv_exports(spark, str(tmp_path), str(tmp_path / "stored")).collect()
    counts = {(r["source_table"], r["column_name"]): tuple(r)[2:] for r in profile}
    assert counts["order_items", "seller_id"] == (2, 2, 1)
    assert counts["products", "product_category_name"] == (2, 1, 1)
    assert counts["shop_orders", "order_delivered_carrier_date"] == (2, 0, 0)
    months = jobs.agg_monthly_orders(spark, str(tmp_path / "stored")).collect()
    assert {r["year_month"] for r in months} == {"2018-03", "2018-04"}


def _python_parse(text):
    import re

    if text is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}", text):
        return None
    try:
        return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


def test_parse_order_time_matches_python_on_generated_text(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    field = st.integers(min_value=0, max_value=99).map(lambda n: f"{n:02d}")
    stamp = st.builds(
        lambda y, mo, d, h, mi, s: f"{y:04d}-{mo}-{d} {h}:{mi}:{s}",
        st.integers(min_value=1, max_value=9999),
        field, field, field, field, field,
    )
    noisy = st.one_of(
        stamp,
        stamp.map(lambda t: t.replace(" ", "T")),
        stamp.map(lambda t: " " + t),
        stamp.map(lambda t: t[:-3]),
        stamp.map(lambda t: t + "\n"),
        st.text(max_size=20),
        st.none(),
    )

    @settings(max_examples=10, deadline=None)
    @given(texts=st.lists(noisy, min_size=1, max_size=60))
    def check(texts):
        df = spark.createDataFrame([(t,) for t in texts], "s string")
        got = [r[0] for r in df.select(parse_order_time("s")).collect()]
        assert got == [_python_parse(t) for t in texts]

    check()
