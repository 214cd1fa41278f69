"""Invariants: brute-force top-1, partition independence, totals, reruns."""

from __future__ import annotations

import os
import tempfile

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.conftest import assert_same_rows
from tidemart import jobs
from tidemart.operators.topn import asc, desc, first_per_key
from tidemart.plans import pipeline
from tidemart.sources.raw import read_sources

small_ints = st.one_of(st.none(), st.integers(min_value=-3, max_value=3))
rows_strategy = st.lists(
    st.tuples(st.sampled_from(["a", "b", "c", None]), small_ints, small_ints, st.sampled_from(["x", "y"])),
    min_size=0,
    max_size=40,
)


def _brute_first(rows):
    """Expected first row per key: largest v (NULL last), then smallest w (NULL last), then t."""
    best = {}
    for key, v, w, t in rows:
        rank = (v is None, -(v or 0), w is None, w or 0, t)
        if key not in best or rank < best[key][0]:
            best[key] = (rank, (key, v, w, t))
    return sorted((r for _, r in best.values()), key=repr)


@settings(max_examples=25, deadline=None)
@given(rows=rows_strategy)
def test_first_per_key_matches_brute_force(spark, rows):
    df = spark.createDataFrame(rows, "k string, v int, w int, t string")
    got = first_per_key(df, ["k"], [desc("v"), asc("w"), asc("t")]).collect()
    assert sorted((tuple(r) for r in got), key=repr) == _brute_first(rows)


def test_results_do_not_depend_on_partitioning(spark, data_root):
    folder = os.path.join(data_root, "odd")
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for partitions in ("1", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            results.append(
                [tuple(r) for r in jobs.agg_monthly_orders(spark, folder).collect()]
            )
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    assert_same_rows(spark.createDataFrame(results[0], jobs.agg_monthly_orders(spark, folder).schema), results[1])


def test_monthly_orders_add_up_to_fact_orders(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    monthly = jobs.agg_monthly_orders(spark, folder).agg({"total_orders": "sum"}).first()[0]
    fact = jobs.fct_orders(spark, folder).select("order_id").distinct().count()
    assert monthly == fact
    shares = jobs.payment_share(spark, folder).agg({"order_share": "sum"}).first()[0]
    assert abs(shares - 1.0) < 1e-12
    statuses = jobs.order_status_summary(spark, folder).agg({"order_share": "sum"}).first()[0]
    assert abs(statuses - 1.0) < 1e-12


def test_build_rerun_after_partial_run_gives_same_tables(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    target = tempfile.mkdtemp(prefix="marts-")
    sources = read_sources(spark, folder)
    # A run that stopped after the enriched table and part of the fact were written.
    sources_partial = sources.replace(shop_orders=sources.shop_orders.limit(100))
    pipeline.build_marts(spark, sources_partial, target, namespace="rerun", fail_on_error=False)
    first = pipeline.build_marts(spark, sources, target, namespace="rerun", fail_on_error=False)
    snapshot = {
        name: [tuple(r) for r in spark.table(f"rerun.{name}").collect()]
        for name in pipeline.MODEL_ORDER
        if name != "orders_enriched"
    }
    second = pipeline.build_marts(spark, sources, target, namespace="rerun", fail_on_error=False)
    assert first.row_counts == second.row_counts
    for name, rows in snapshot.items():
        assert_same_rows(spark.table(f"rerun.{name}"), rows)
        assert spark.table(f"rerun.{name}").count() == first.row_counts[name]
