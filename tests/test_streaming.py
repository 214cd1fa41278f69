"""Streaming jobs survive a stop and restart without losing or repeating rows."""

from __future__ import annotations

import os
import random
import tempfile
from collections import Counter

import pyarrow.parquet as pq

from tests.conftest import assert_same_rows, duck_for
from tidemart import jobs
from tidemart.plans import enrich as enrich_plan
from tidemart.schemas import ORDER_ITEMS, SHOP_ORDERS
from tidemart.sources.raw import read_sources
from tidemart.streaming import orders as streams
from tidemart.streaming import overdue, top_products


def _land_in_chunks(source: str, landing: str, chunks: int) -> list[str]:
    """Split the raw order file, in file order, into ``chunks`` files; return their paths."""
    table = pq.read_table(source)
    size = -(-table.num_rows // chunks)
    paths = []
    for i in range(chunks):
        path = os.path.join(landing, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * size, size), path)
        paths.append(path)
    return paths


def _staged_run(spark, folder, start):
    """Land two thirds of the orders, run, stop; land the rest, restart, run, stop."""
    scratch = tempfile.mkdtemp(prefix="stream-")
    landing, pending = os.path.join(scratch, "landing"), os.path.join(scratch, "pending")
    os.makedirs(landing)
    os.makedirs(pending)
    parts = _land_in_chunks(os.path.join(folder, "shop_orders.parquet"), pending, 3)
    for path in parts[:2]:
        os.rename(path, os.path.join(landing, os.path.basename(path)))
    for round_ in range(2):
        stream = streams.read_order_stream(spark, landing, max_files_per_trigger=1)
        query = start(stream, scratch)
        query.processAllAvailable()
        query.stop()
        if round_ == 0:
            os.rename(parts[2], os.path.join(landing, os.path.basename(parts[2])))
    return scratch


def test_dedup_stream_restart(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    scratch = _staged_run(
        spark,
        folder,
        lambda s, d: streams.start_dedup_stream(s, f"{d}/sink", f"{d}/checkpoint"),
    )
    result = spark.read.parquet(f"{scratch}/sink")
    expected = duck_for(folder).execute(streams.STREAM_DEDUP_ORDERS_SQL).fetchall()
    assert_same_rows(result, expected)


def test_monthly_stream_restart(spark, data_root):
    folder = os.path.join(data_root, "odd")
    scratch = _staged_run(
        spark,
        folder,
        lambda s, d: streams.start_monthly_stream(s, f"{d}/table", f"{d}/checkpoint"),
    )
    result = spark.read.parquet(f"{scratch}/table")
    expected = duck_for(folder).execute(streams.STREAM_MONTHLY_ORDERS_SQL).fetchall()
    assert_same_rows(result, expected)


def test_enrich_stream_restart(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    lookups = streams.materialise_lookups(read_sources(spark, folder))
    scratch = _staged_run(
        spark,
        folder,
        lambda s, d: streams.start_enrich_stream(s, lookups, f"{d}/sink", f"{d}/checkpoint"),
    )
    result = spark.read.parquet(f"{scratch}/sink")
    expected = duck_for(folder).execute(enrich_plan.ENRICH_ORDERS_SQL).fetchall()
    assert_same_rows(result, expected)


def test_streams_read_every_table_layout(spark, data_root):
    """One file, ``<name>.parquet/`` and ``<name>/`` with part files give the same counts."""
    source = os.path.join(data_root, "sf0.001", "shop_orders.parquet")
    orders = spark.read.parquet(source)
    expected = orders.select("order_id").distinct().count()
    for name in ("shop_orders.parquet", "shop_orders"):
        folder = tempfile.mkdtemp(prefix="layout-")
        orders.repartition(3).write.parquet(os.path.join(folder, name))
        assert jobs.stream_dedup_orders(spark, folder).count() == expected
    assert jobs.stream_dedup_orders(spark, os.path.dirname(source)).count() == expected


def test_overdue_orders_alert_once_also_after_a_restart(spark, data_root):
    for name in ("sf0.001", "odd"):
        folder = os.path.join(data_root, name)
        scratch = _staged_run(
            spark, folder, lambda s, d: overdue.start_overdue_stream(s, f"{d}/alerts", f"{d}/checkpoint")
        )
        expected = duck_for(folder).execute(overdue.STREAM_OVERDUE_ORDERS_SQL).fetchall()
        assert_same_rows(spark.read.schema(overdue.ALERT).parquet(f"{scratch}/alerts"), expected)


def test_alert_comes_when_the_clock_passes_the_estimate(spark):
    """Made-up orders, one file per step; the alert of ``a`` needs no new row of ``a``."""
    scratch = tempfile.mkdtemp(prefix="overdue-")
    rows = [("a", "2024-01-01 10:00:00", "2024-01-05 00:00:00"), ("b", "2024-01-05 00:00:00", "2024-02-01 00:00:00"),
            ("c", "2024-01-05 00:00:01", None), ("late", "2023-01-01 00:00:00", "2023-01-02 00:00:00"),
            ("a", "2024-01-01 10:00:00", "2024-01-05 00:00:00")]
    seen = []
    for i, (order, purchase, estimate) in enumerate(rows):
        values = dict.fromkeys(SHOP_ORDERS.fieldNames()) | {
            "order_id": order, "customer_id": "x", "order_status": "shipped",
            "order_purchase_timestamp": purchase, "order_estimated_delivery_date": estimate,
        }
        spark.createDataFrame([values], SHOP_ORDERS).coalesce(1).write.mode("append").parquet(f"{scratch}/landing")
        query = overdue.start_overdue_stream(
            streams.read_order_stream(spark, f"{scratch}/landing"), f"{scratch}/alerts", f"{scratch}/checkpoint"
        )
        query.processAllAvailable()
        query.stop()
        seen.append(sorted(r["order_id"] for r in spark.read.schema(overdue.ALERT).parquet(f"{scratch}/alerts").collect()))
    assert seen == [[], [], ["a"], ["a", "late"], ["a", "late"]]


def test_orders_with_one_estimate_share_timers(spark):
    """Made-up orders, all due at the same time; the second file moves the clock past it."""
    scratch, n = tempfile.mkdtemp(prefix="overdue-"), 3000
    columns = {"customer_id": "'x'", "order_status": "'shipped'", "order_estimated_delivery_date": "'2024-01-05 00:00:00'"}
    waiting = 0
    for orders, purchase in ((f"range({n})", "2024-01-01 10:00:00"), ("range(1)", "2024-01-06 00:00:00")):
        values = columns | {"order_id": "concat('o', id)", "order_purchase_timestamp": f"'{purchase}'"}
        rows = spark.sql(f"SELECT * FROM {orders}").selectExpr(
            *[f"CAST({values.get(c, 'NULL')} AS STRING) AS {c}" for c in SHOP_ORDERS.fieldNames()]
        )
        rows.coalesce(1).write.mode("append").parquet(f"{scratch}/landing")
        stream = streams.read_order_stream(spark, f"{scratch}/landing")
        query = overdue.start_overdue_stream(stream, f"{scratch}/alerts", f"{scratch}/checkpoint")
        query.processAllAvailable()
        query.stop()
        waiting = max([waiting, *[o["numRowsTotal"] for p in query.recentProgress for o in p["stateOperators"]]])
    assert 0 < waiting <= overdue.TIMERS
    alerts = spark.read.schema(overdue.ALERT).parquet(f"{scratch}/alerts")
    assert alerts.count() == alerts.select("order_id").distinct().count() == n


def test_best_sellers_keep_their_bounds_after_a_restart(spark, monkeypatch):
    """Made-up items of many products; the bounds hold with far fewer counters than products."""
    monkeypatch.setattr(top_products, "COUNTERS", 40)
    monkeypatch.setattr(top_products, "LISTED_PART", 10)
    monkeypatch.setattr(top_products.merged_summary, "__defaults__", (40,))
    rng, scratch = random.Random(3), tempfile.mkdtemp(prefix="best-")
    sold = Counter()
    for step in range(4):
        rows = [f"p{rng.choice((0, 1, 2))}" if rng.random() < 0.5 else f"x{rng.randrange(3000)}" for _ in range(3000)]
        rows += ["p9"] * (2500 if step == 1 else 0)
        sold.update(rows)
        items = spark.createDataFrame([dict.fromkeys(ORDER_ITEMS.fieldNames()) | {"product_id": p} for p in [*rows, None]], ORDER_ITEMS)
        items.coalesce(1).write.mode("append").parquet(f"{scratch}/landing")
        stream = streams.read_order_stream(spark, f"{scratch}/landing", schema=ORDER_ITEMS)
        query = top_products.start_top_products_stream(stream, f"{scratch}/summary", f"{scratch}/checkpoint")
        query.processAllAvailable()
        query.stop()
        found = {r[0]: r[1] for r in top_products.top_products(spark, f"{scratch}/summary").collect()}
        n = sold.total()
        assert {p for p, k in sold.items() if k > n / 10} <= found.keys() <= {p for p, k in sold.items() if k >= n / 20}
        assert all(0 <= sold[p] - k <= n / 40 for p, k in found.items())
    assert top_products.top_products(spark, f"{scratch}/none").count() == 0
