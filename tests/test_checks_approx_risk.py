"""Seeded check failures, approximate aggregates against exact ones, the risk model, plans."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from tests.conftest import duck_for
from tests.fixtures import edge_sources
from tidemart import jobs
from tidemart.operators.quality import run_checks
from tidemart.plans import enrich, models, pipeline, risk
from tidemart.plans.analysis import (
    approx_delivery_quantiles_by_state,
    approx_unique_customers_by_month,
)
from tidemart.sources.raw import read_sources


def _models(stg, fct):
    built = {"stg_orders": stg, "fct_orders": fct}
    built.update({name: build(stg) for name, build in pipeline.DIMENSIONS.items()})
    built.update({name: build(fct) for name, build in pipeline.MARTS.items()})
    return built


def test_seeded_faults_fail_at_their_severity(spark):
    stg = models.stg_orders(enrich.enrich_orders(edge_sources(spark)))
    fct = models.fct_orders(stg)
    broken_stg = stg.unionByName(stg.limit(1).withColumn("order_id", F.lit(None).cast("string")))
    broken_fct = fct.unionByName(fct.limit(1)).unionByName(
        fct.where("order_id = 'e1'").limit(1).withColumn("price", F.lit(-1.0))
    )
    report = {
        (r["model"], r["check_name"], r["target"]): (r["failures"], r["status"])
        for r in run_checks(_models(broken_stg, broken_fct)).collect()
    }
    assert report[("stg_orders", "not_null", "order_id")] == (1, "error")
    assert report[("fct_orders", "unique", "order_item_key")][1] == "error"
    assert report[("fct_orders", "expression", "price >= 0")] == (1, "warn")
    assert report[("dim_date", "unique", "date_key")] == (0, "pass")


def test_quality_gate_raises_on_error(spark, tmp_path):
    from tidemart.operators.quality import QualityGateFailed

    src = edge_sources(spark)
    orphan = src.shop_orders.limit(1).withColumn("order_id", F.lit("e9")).withColumn(
        "customer_id", F.lit("nobody")
    )
    with pytest.raises(QualityGateFailed):
        pipeline.build_marts(spark, src.replace(shop_orders=src.shop_orders.unionByName(orphan)),
                             str(tmp_path / "marts"), namespace="gate_test")


def test_approx_unique_customers_within_three_percent(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    got = {
        r["year_month"]: r["unique_customers_estimate"]
        for r in approx_unique_customers_by_month(jobs.fct_orders(spark, folder)).collect()
    }
    exact = dict(
        duck_for(folder)
        .execute(
            models.sql_over_models(
                "SELECT strftime(order_purchase_date, '%Y-%m'), count(DISTINCT customer_unique_id) "
                "FROM fact GROUP BY 1"
            )
        )
        .fetchall()
    )
    assert set(got) == set(exact)
    for month, n in exact.items():
        assert abs(got[month] - n) <= 0.03 * n, (month, got[month], n)


def test_approx_quantile_ranks_within_tolerance(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    got = {
        r["customer_state"]: r
        for r in approx_delivery_quantiles_by_state(jobs.fct_orders(spark, folder)).collect()
    }
    values = duck_for(folder).execute(
        models.sql_over_models(
            "SELECT customer_state, list(delivery_days ORDER BY delivery_days) FROM "
            "(SELECT DISTINCT customer_state, order_id, delivery_days FROM fact "
            "WHERE customer_state IS NOT NULL AND delivery_days IS NOT NULL) GROUP BY 1"
        )
    ).fetchall()
    assert set(got) == {state for state, _ in values}
    for state, days in values:
        n = len(days)
        assert got[state]["delivered_orders"] == n
        tolerance = max(1, 0.01 * n)
        for quantile, column in ((0.5, "median_delivery_days"), (0.9, "p90_delivery_days")):
            target = math.ceil(quantile * n)
            ranks = [i + 1 for i, v in enumerate(days) if v == got[state][column]]
            assert ranks and min(abs(r - target) for r in ranks) <= tolerance, (state, column)


def test_risk_model_beats_base_rate_on_held_out_orders(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "sf0.1")
    features = risk.order_features(jobs.fct_orders(spark, folder)).cache()
    labelled = risk.delivered(features)
    split = F.abs(F.xxhash64("order_id")) % 5
    train, test = labelled.where(split != 0), labelled.where(split == 0)
    model = risk.train(train, str(tmp_path / "model"))
    scored = model.model.transform(test)
    auc = BinaryClassificationEvaluator(labelCol="late", metricName="areaUnderROC").evaluate(scored)
    assert auc > 0.7
    base = train.agg(F.avg("late")).first()[0]
    losses = scored.select(
        F.avg(
            -(F.col("late") * F.log(F.greatest(F.lit(1e-12), risk_probability()))
              + (1 - F.col("late")) * F.log(F.greatest(F.lit(1e-12), 1 - risk_probability())))
        ).alias("model"),
        F.avg(
            -(F.col("late") * math.log(base) + (1 - F.col("late")) * math.log(1 - base))
        ).alias("base"),
    ).first()
    assert losses["model"] < losses["base"]
    open_scored = jobs.late_delivery_risk_model(spark, folder)
    assert open_scored.where("late_probability < 0 OR late_probability > 1").count() == 0
    assert open_scored.count() == risk.open_orders(features).count()


def risk_probability():
    from pyspark.ml.functions import vector_to_array

    return vector_to_array("probability")[1]


def test_fact_dedup_reuses_join_partitioning_and_scans_are_pruned(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        fact = models.fct_orders(models.stg_orders(enrich.enrich_orders(read_sources(spark, folder))))
        plan = fact._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    exchanges = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert exchanges and not any("order_item_id" in line for line in exchanges)
    scans = [line for line in plan.splitlines() if "shop_orders" in line and "ReadSchema" in line]
    assert all("order_approved_at" not in line for line in scans)
