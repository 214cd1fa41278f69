"""Runnable jobs: each takes a session and the folder holding the raw tables.

A job reads the raw tables it needs with declared schemas, builds its result as
one lazy plan and returns the DataFrame; the caller decides whether to show,
collect or write it. Jobs that store data take a ``target_dir``; without one they
write under the shared work area named by ``spark.checkpoint.dir``. They return
what they read back. Landing, streams and refreshes given the same target again
go on where the last run ended.
"""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemart.functions.timestamps import parse_order_time
from tidemart.operators import contracts, lookups, profiling
from tidemart.operators.merge import upsert_partitioned
from tidemart.operators.quality import MODEL_CHECKS, run_checks
from tidemart.plans import analysis, anomalies, assortment, cities, comments, customers, dashboard, forecast
from tidemart.plans import monthly_refresh, payments, periods, pipeline, proximity, reports, reviews, risk, shipping
from tidemart.plans import enrich as enrich_plan
from tidemart.plans import models
from tidemart.schemas import ENRICHMENT_INPUTS, FACT, RAW_SCHEMAS
from tidemart.session import cut_lineage, new_work_dir, output_dir, stage_parquet
from tidemart.sinks import files, warehouse
from tidemart.sources.landing import land_raw_sources as land
from tidemart.sources.raw import read_csv_table, read_raw_table, read_sources, table_path
from tidemart.streaming import orders as order_streams
from tidemart.streaming import overdue
from tidemart.streaming import top_products as best_sellers

log = logging.getLogger(__name__)


def _enriched(spark: SparkSession, source_dir: str) -> DataFrame:
    return enrich_plan.enrich_orders(read_sources(spark, source_dir))


def _stg(spark: SparkSession, source_dir: str) -> DataFrame:
    return models.stg_orders(_enriched(spark, source_dir))


def _fct(spark: SparkSession, source_dir: str) -> DataFrame:
    return models.fct_orders(_stg(spark, source_dir))


# -- order-grain building blocks ------------------------------------------------


def parse_order_timestamps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per order: parsed times, calendar parts, delivery durations and on-time flag."""
    return enrich_plan.parse_order_timestamps(read_raw_table(spark, source_dir, "shop_orders"))


def dominant_payment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per order, the single largest payment row."""
    return lookups.dominant_payment(read_raw_table(spark, source_dir, "order_payments"))


def order_review_score(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean review score per order."""
    return lookups.order_review_score(read_raw_table(spark, source_dir, "order_reviews"))


def translate_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every product with its English category name."""
    return lookups.translate_categories(
        read_raw_table(spark, source_dir, "products"),
        read_raw_table(spark, source_dir, "category_translation"),
    )


# -- models -----------------------------------------------------------------------


def stg_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed staging rows, also published as the temporary view ``stg_orders``."""
    stg = _stg(spark, source_dir)
    stg.createOrReplaceTempView("stg_orders")
    return spark.table("stg_orders")


def fct_orders(spark: SparkSession, source_dir: str, location: str | None = None) -> DataFrame:
    """Deduplicated item fact with surrogate key, stored as table ``marts.fct_orders``.

    The table is replaced in full on every run and read back.
    """
    path = location or output_dir(spark, "fct_orders", source_dir)
    warehouse.materialize(spark, _fct(spark, source_dir), "marts.fct_orders", "table", path)
    return spark.table("marts.fct_orders")


def dim_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per translated category: orders, items, price revenue, mean price and review."""
    return models.dim_product(_stg(spark, source_dir))


def dim_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per customer state and city: people, orders, revenue, item value, review and delivery days."""
    return models.dim_customer(_stg(spark, source_dir))


def dim_seller(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per seller and place: orders, items, price revenue, mean price, review and delivery days."""
    return models.dim_seller(_stg(spark, source_dir))


def dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Calendar attributes of every purchase date that occurs."""
    return models.dim_date(_stg(spark, source_dir))


def agg_monthly_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per purchase month: orders, items, revenue, means and on-time counts."""
    return models.agg_monthly_orders(_fct(spark, source_dir))


def agg_category_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per translated category: orders, items, revenue, means and on-time rate."""
    return models.agg_category_performance(_fct(spark, source_dir))


def agg_delivery_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per customer state, delivered rows only: durations, delay, on-time counts, review."""
    return models.agg_delivery_performance(_fct(spark, source_dir))


def agg_payment_analysis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per dominant payment type: orders, items, payment value and review."""
    return models.agg_payment_analysis(_fct(spark, source_dir))


# -- enrichment and sinks -----------------------------------------------------------


def enrich_orders(spark: SparkSession, source_dir: str, target_dir: str | None = None) -> DataFrame:
    """Build the enriched table, store it as Parquet (replacing earlier output), read it back."""
    target = target_dir or output_dir(spark, "orders_enriched", source_dir)
    report = files.write_parquet(_enriched(spark, source_dir), target)
    log.info("enrich_orders wrote %d rows to %s", report.rows_written, report.path)
    return spark.read.parquet(target)


def publish_enriched(spark: SparkSession, source_dir: str, target_dir: str | None = None) -> DataFrame:
    """Publish the enriched table to a processed area, replacing all earlier files."""
    target = target_dir or output_dir(spark, "processed", source_dir)
    files.publish_parquet(spark, _enriched(spark, source_dir), target)
    return warehouse.read_published(spark, target)


def load_warehouse_table(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Publish the enriched rows, validate them, then truncate and reload ``orders_enriched``."""
    work = target_dir or output_dir(spark, "warehouse-load", source_dir)
    processed = f"{work}/processed"
    files.publish_parquet(spark, _enriched(spark, source_dir), processed)
    report = warehouse.load_warehouse_table(
        spark, processed, namespace="warehouse", location=f"{work}/warehouse/orders_enriched"
    )
    log.info("loaded %s: read %d, loaded %d", report.table, report.rows_read, report.rows_loaded)
    return spark.table("`warehouse`.`orders_enriched`")


def load_database(
    spark: SparkSession, source_dir: str, url: str, table: str = "orders_enriched", batch_rows: int = 10_000
) -> DataFrame:
    """Validate the enriched rows, then truncate and reload a table of an external database over JDBC.

    ``url`` is the JDBC address; its driver must be on Spark's class path. User and
    password come from the environment variables ``JDBC_USER`` and ``JDBC_PASSWORD``,
    so that they show in no command line. Returns ``table_name, rows_loaded``.
    """
    enriched = stage_parquet(_enriched(spark, source_dir), "database-load")
    if broken := contracts.contract_violation_count(enriched):
        raise warehouse.ContractViolation(f"{broken} contract violations; load refused, table kept")
    login = {"user": os.environ.get("JDBC_USER"), "password": os.environ.get("JDBC_PASSWORD")}
    properties = {"batchsize": str(batch_rows)} | {k: v for k, v in login.items() if v}
    loaded = warehouse.load_jdbc(enriched, url, table, properties)
    return spark.createDataFrame([(table, loaded)], "table_name string, rows_loaded bigint")


def land_raw_sources(spark: SparkSession, source_dir: str, target_dir: str | None = None) -> DataFrame:
    """Land the nine raw tables under ``<target_dir>/raw/<name>``, skipping landed ones."""
    area = target_dir or new_work_dir(spark, "landing")
    tables = {name: read_raw_table(spark, source_dir, name) for name in RAW_SCHEMAS}
    return land(spark, tables, area)


def import_csv_exports(
    spark: SparkSession, source_dir: str, target_dir: str | None = None, file_names: dict[str, str] | None = None
) -> DataFrame:
    """Import a folder of CSV exports as typed tables every other job can run on; returns a profile.

    Each of the nine raw tables is read from ``<name>.csv`` (a file or a folder of
    files), or from the name that ``file_names`` gives for it, and stored as
    ``<target_dir>/<name>.parquet``. The profile has one row per stored table and column.
    """
    names = {name: f"{name}.csv" for name in RAW_SCHEMAS} | (file_names or {})
    if unknown := sorted(set(names) - set(RAW_SCHEMAS)):
        raise ValueError(f"no such table: {', '.join(unknown)}")
    target = (target_dir or output_dir(spark, "imported", source_dir)).rstrip("/")
    for name in RAW_SCHEMAS:
        table = read_csv_table(spark, f"{source_dir.rstrip('/')}/{names[name]}", name)
        table.write.mode("overwrite").parquet(f"{target}/{name}.parquet")
    log.info("imported tables are in %s", target)
    return profiling.column_profiles({name: read_raw_table(spark, target, name) for name in RAW_SCHEMAS})


def write_month_partitioned_fact(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Store the fact partitioned by purchase year and month; return the stored rows."""
    target = target_dir or output_dir(spark, "fct_by_month", source_dir)
    files.write_month_partitioned(_fct(spark, source_dir), target)
    return spark.read.schema(FACT).parquet(target).select(*FACT.fieldNames())


def write_clustered_fact(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Store the fact partitioned by purchase day, clustered by state and category."""
    target = target_dir or output_dir(spark, "fct_by_day", source_dir)
    files.write_day_clustered(_fct(spark, source_dir), target)
    return spark.read.schema(FACT).parquet(target).select(*FACT.fieldNames())


def write_multi_clustered_fact(spark: SparkSession, source_dir: str, target_dir: str | None = None) -> DataFrame:
    """Store the fact so that a filter on state, category or day alone skips most files."""
    target = target_dir or output_dir(spark, "fct_multi_clustered", source_dir)
    files.write_multi_clustered(stage_parquet(_fct(spark, source_dir), "fact"), target)
    return spark.read.schema(FACT).parquet(target)


def write_bucketed_fact(
    spark: SparkSession,
    source_dir: str,
    buckets: int = 8,
    table: str = "fct_orders_bucketed",
    target_dir: str | None = None,
) -> DataFrame:
    """Save the fact as a catalog table bucketed by customer state, sorted by purchase date."""
    path = target_dir or output_dir(spark, "fct_bucketed", source_dir)
    warehouse.save_bucketed(_fct(spark, source_dir), table, buckets, location=path)
    return spark.table(table).select(*FACT.fieldNames())


def enforce_load_contract(spark: SparkSession, source_dir: str) -> DataFrame:
    """Enriched rows that break the warehouse contract, one row per broken rule."""
    return contracts.contract_violations(_enriched(spark, source_dir))


def quarantine_invalid_orders(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Raw orders with a missing or unreadable purchase time, stored as ``quarantine.invalid_orders``."""
    target = target_dir or new_work_dir(spark, "quarantine")
    quarantined = contracts.quarantine_invalid_orders(read_raw_table(spark, source_dir, "shop_orders"))
    warehouse.materialize(spark, quarantined, "quarantine.invalid_orders", "table", target)
    return spark.table("quarantine.invalid_orders")


def upsert_fact_orders(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    cutoff: str = "2018-01-01 00:00:00",
) -> DataFrame:
    """Store the fact of an early batch of orders, then merge the fact of all orders into it.

    Batch 1 holds the orders purchased before ``cutoff``, batch 2 all orders;
    the other tables are read whole both times. The merge replaces rows with a
    matching ``order_item_key`` and inserts new ones, rewriting only the
    affected months.
    """
    target = target_dir or new_work_dir(spark, "fct_upsert")
    sources = read_sources(spark, source_dir)
    purchase = parse_order_time("order_purchase_timestamp")
    first = sources.replace(
        shop_orders=sources.shop_orders.where(purchase < F.lit(cutoff).cast("timestamp_ntz"))
    )
    months = ["order_purchase_year", "order_purchase_month"]
    for batch in (first, sources):
        fct = models.fct_orders(models.stg_orders(enrich_plan.enrich_orders(batch)))
        upsert_partitioned(spark, fct, target, key="order_item_key", partition_by=months)
    return spark.read.schema(FACT).parquet(target).select(*FACT.fieldNames())


# -- pipeline and checks -----------------------------------------------------------------


def _store_run_status(spark: SparkSession, target: str, status: str, failed_checks: int | None) -> None:
    row = spark.createDataFrame([(status, failed_checks)], "status string, failed_checks int")
    warehouse.materialize(spark, row, "marts.run_status", "table", f"{target}/run_status")


def build_marts(spark: SparkSession, source_dir: str, target_dir: str | None = None) -> DataFrame:
    """Full refresh of every model; returns ``model, row_count``.

    The check report is stored as ``marts.quality_report`` and the outcome as
    ``marts.run_status``: ``failed`` if a check of severity ``error`` failed, in
    which case the command line exits with 1. A run that stopped half-way leaves ``running``.
    """
    target = target_dir or output_dir(spark, "marts", source_dir)
    _store_run_status(spark, target, "running", None)
    result = pipeline.build_marts(
        spark, read_sources(spark, source_dir), target, namespace="marts", fail_on_error=False
    )
    _store_run_status(spark, target, "succeeded" if result.succeeded else "failed", len(result.failed_checks))
    if not result.succeeded:
        log.error("build_marts failed its quality gate: %d error checks", len(result.failed_checks))
    return pipeline.row_count_report(spark, result)


def refresh_changed_months(spark: SparkSession, source_dir: str, target_dir: str | None = None) -> DataFrame:
    """Bring stored tables and marts up to date, rewriting only purchase months that changed.

    Give the same target every time; the first run builds everything.
    """
    target = target_dir or output_dir(spark, "refreshed", source_dir)
    return monthly_refresh.refresh_changed_months(spark, read_sources(spark, source_dir), target)


def _checked_models(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """All models, with the enriched rows and the fact stored once; each model reads the columns it needs."""
    stg = models.stg_orders(stage_parquet(_enriched(spark, source_dir), "enriched"))
    fct = stage_parquet(models.fct_orders(stg), "fact")
    built = {"stg_orders": stg, "fct_orders": fct}
    built.update({name: build(stg) for name, build in pipeline.DIMENSIONS.items()})
    built.update({name: build(fct) for name, build in pipeline.MARTS.items()})
    return built


def run_quality_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 27 declared checks with failures and status."""
    return run_checks(_checked_models(spark, source_dir), MODEL_CHECKS)


# -- dashboard reports ----------------------------------------------------------------------


def _marts(spark: SparkSession, source_dir: str, names: tuple[str, ...]) -> dict[str, DataFrame]:
    fct = _fct(spark, source_dir)
    return {name: pipeline.MARTS[name](fct) for name in names}


def kpi_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row of headline figures computed from the monthly and delivery marts."""
    marts = _marts(spark, source_dir, ("agg_monthly_orders", "agg_delivery_performance"))
    return reports.kpi_summary(marts["agg_monthly_orders"], marts["agg_delivery_performance"])


def monthly_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders and revenue per month, oldest first."""
    return reports.monthly_trend(agg_monthly_orders(spark, source_dir))


def top_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 highest-revenue categories with their review score, ascending by revenue."""
    return reports.top_categories(agg_category_performance(spark, source_dir))


def category_deep_dive(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders, revenue and review of the 20 highest-revenue categories."""
    return reports.category_deep_dive(agg_category_performance(spark, source_dir))


def state_on_time_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer states by on-time rate, best first."""
    return reports.state_on_time_ranking(agg_delivery_performance(spark, source_dir))


def delivery_vs_review(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per state: delivery days, review, orders and on-time rate, busiest first."""
    return reports.delivery_vs_review(agg_delivery_performance(spark, source_dir))


def payment_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each payment type's share of orders."""
    return reports.payment_share(agg_payment_analysis(spark, source_dir))


def payment_value_by_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean payment and review per payment type, largest total first."""
    return reports.payment_value_by_type(agg_payment_analysis(spark, source_dir))


def monthly_on_time_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """On-time rate per month, oldest first."""
    return reports.monthly_on_time_trend(agg_monthly_orders(spark, source_dir))


def refresh_dashboard(spark: SparkSession, source_dir: str, target_dir: str | None = None) -> DataFrame:
    """Every dashboard report as one long table, read from the stored marts and stored beside them.

    ``target_dir`` is the target that ``build_marts`` was given, or its default.
    The marts are built first only if they are not stored there yet.
    """
    stored = target_dir or output_dir(spark, "marts", source_dir)
    if not all(files.path_exists(spark, f"{stored}/{name}/_SUCCESS") for name in dashboard.MARTS_READ):
        build_marts(spark, source_dir, stored)
    marts = {name: spark.read.parquet(f"{stored}/{name}") for name in dashboard.MARTS_READ}
    warehouse.materialize(spark, dashboard.dashboard_tiles(marts), "marts.dashboard", "table", f"{stored}/dashboard")
    return spark.read.parquet(f"{stored}/dashboard")


# -- further analyses -----------------------------------------------------------------------------


def monthly_revenue_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Month-over-month growth of orders and revenue."""
    return analysis.monthly_revenue_growth(agg_monthly_orders(spark, source_dir))


def category_monthly_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders, items and revenue per translated category and month."""
    return analysis.category_monthly_revenue(_fct(spark, source_dir))


def state_to_state_shipping(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flows from seller state to customer state: orders, items, freight, days."""
    return analysis.state_to_state_shipping(_fct(spark, source_dir))


def repeat_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """People with two or more orders: count, first and last date, total spent."""
    return analysis.repeat_customers(_fct(spark, source_dir))


def review_score_by_delivery_outcome(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders and review for on-time, late and undelivered orders."""
    return analysis.review_score_by_delivery_outcome(_fct(spark, source_dir))


def top_sellers_by_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 sellers with the highest price revenue."""
    return analysis.top_sellers_by_revenue(dim_seller(spark, source_dir))


def seller_on_time_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per seller: orders, delivered, on time and on-time share of delivered."""
    return analysis.seller_on_time_performance(_fct(spark, source_dir))


def state_monthly_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders and revenue per customer state and month."""
    return analysis.state_monthly_orders(_fct(spark, source_dir))


def customer_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of each first-purchase month's people ordering again later."""
    return analysis.customer_cohort_retention(_fct(spark, source_dir))


def late_delivery_by_seller_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per seller state: delivered and late orders and how late."""
    return analysis.late_delivery_by_seller_state(_fct(spark, source_dir))


def freight_share_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Freight as a share of item value per translated category and month."""
    return analysis.freight_share_by_category(_fct(spark, source_dir))


def repeat_purchase_interval(spark: SparkSession, source_dir: str) -> DataFrame:
    """Median and 90th percentile of days between a person's orders, per customer state."""
    return analysis.repeat_purchase_interval(_fct(spark, source_dir))


def customer_rfm_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score every person from 1 to 5 by recency, frequency and money spent."""
    return customers.customer_rfm_scores(cut_lineage(customers.person_activity(_fct(spark, source_dir))))


def category_basket_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Translated categories bought in one order, with how much more often than by chance."""
    return customers.category_basket_pairs(cut_lineage(customers.order_baskets(_fct(spark, source_dir))))


def delivery_by_distance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Freight, delivery time and lateness per 250 km between seller and buyer."""
    people = [read_raw_table(spark, source_dir, name) for name in ("buyers", "sellers", "zip_geolocation")]
    return shipping.delivery_by_distance(_fct(spark, source_dir), *people)


def late_delivery_causes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per customer state: late orders by cause, late handover or slow transport."""
    tables = [read_raw_table(spark, source_dir, name) for name in ("shop_orders", "order_items", "buyers")]
    return shipping.late_delivery_causes(*tables)


def reconcile_order_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders whose payments do not add up to the price and freight of their items."""
    tables = [read_raw_table(spark, source_dir, name) for name in ("order_items", "order_payments")]
    return payments.reconcile_order_payments(*tables)


def installments_by_payment_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payments, total and mean value per type and installment count."""
    return analysis.installments_by_payment_type(read_raw_table(spark, source_dir, "order_payments"))


def order_status_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders and share of orders per exported status."""
    return analysis.order_status_summary(read_raw_table(spark, source_dir, "shop_orders"))


def approx_unique_customers_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct people per purchase month."""
    return analysis.approx_unique_customers_by_month(_fct(spark, source_dir))


def unique_customers_any_period(spark: SparkSession, source_dir: str, target_dir: str | None = None) -> DataFrame:
    """Estimated different people over any run of months, from stored monthly summaries."""
    target = target_dir or output_dir(spark, "customer-sketches", source_dir)
    periods.monthly_customer_sketches(_fct(spark, source_dir)).write.mode("overwrite").parquet(target)
    return periods.unique_customers_any_period(spark.read.parquet(target))


def unusual_order_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days on which a customer state had far more or fewer orders than on the same weekday around it."""
    return anomalies.unusual_order_days(stage_parquet(_fct(spark, source_dir), "fact"))


def review_drivers(spark: SparkSession, source_dir: str) -> DataFrame:
    """How delay, freight and price each bear on the review score, the others held equal."""
    return reviews.review_drivers(reviews.order_observations(_fct(spark, source_dir)))


def city_spelling_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Spellings of each city in buyers, sellers and the zip table, with one name for all of them."""
    columns = {
        "buyers": ("customer_state", "customer_city", "customer_zip_code_prefix"),
        "sellers": ("seller_state", "seller_city", "seller_zip_code_prefix"),
        "zip_geolocation": ("geolocation_state", "geolocation_city", "geolocation_zip_code_prefix"),
    }
    places = [read_raw_table(spark, source_dir, t).select(*c).toDF("state", "city", "prefix") for t, c in columns.items()]
    return cities.city_spelling_variants(places[0].union(places[1]).union(places[2]))


def nearer_seller_options(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per item sold, the nearest seller of the same category and how far the item's own seller is."""
    people = [read_raw_table(spark, source_dir, name) for name in ("buyers", "sellers", "zip_geolocation")]
    sold = _fct(spark, source_dir).select("order_item_key", "customer_id", "seller_id", "product_category_name")
    return proximity.nearer_seller_options(stage_parquet(sold, "items-sold"), *people)


def revenue_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Forecast each translated category's revenue for the next three months; logs the error on the last three."""
    monthly = stage_parquet(forecast.monthly_category_revenue(_fct(spark, source_dir)), "monthly-revenue")
    errors = forecast.forecast_errors(monthly).first()
    log.info("absolute error on the last three full months: %s, repeating the month before: %s", *errors)
    return forecast.named_months(forecast.revenue_forecast(monthly))


def product_abc_classes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products in classes A, B and C by their part in total revenue."""
    return assortment.product_abc_classes(_fct(spark, source_dir))


def review_word_effects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words in review comments with the scores that go with them."""
    return comments.review_word_effects(read_raw_table(spark, source_dir, "order_reviews"))


def approx_delivery_quantiles_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of delivery days per state."""
    return analysis.approx_delivery_quantiles_by_state(_fct(spark, source_dir))


def duplicate_raw_rows_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact repeated rows in every raw table."""
    tables = {name: read_raw_table(spark, source_dir, name) for name in RAW_SCHEMAS}
    return profiling.duplicate_rows_report(tables)


def orphan_references_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw rows whose reference points at a missing row, per reference."""
    tables = {name: read_raw_table(spark, source_dir, name) for name in ENRICHMENT_INPUTS}
    return profiling.orphan_references_report(tables)


# -- streaming ----------------------------------------------------------------------------------


def _run_to_end(query) -> None:
    try:
        query.processAllAvailable()
    finally:
        query.stop()


def stream_enrich_orders(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Stream the order rows through the enrichment into an append-only Parquet sink."""
    work = target_dir or new_work_dir(spark, "stream-enrich")
    lookups = order_streams.materialise_lookups(read_sources(spark, source_dir))
    stream = order_streams.read_order_stream(spark, table_path(spark, source_dir, "shop_orders"))
    _run_to_end(
        order_streams.start_enrich_stream(stream, lookups, f"{work}/sink", f"{work}/checkpoint")
    )
    return spark.read.parquet(f"{work}/sink")


def stream_dedup_orders(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Stream the order rows, keeping one row per order id across the whole stream."""
    work = target_dir or new_work_dir(spark, "stream-dedup")
    stream = order_streams.read_order_stream(spark, table_path(spark, source_dir, "shop_orders"))
    _run_to_end(order_streams.start_dedup_stream(stream, f"{work}/sink", f"{work}/checkpoint"))
    return spark.read.parquet(f"{work}/sink")


def stream_monthly_orders(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Stream the order rows into a running table of monthly order counts."""
    work = target_dir or new_work_dir(spark, "stream-monthly")
    stream = order_streams.read_order_stream(spark, table_path(spark, source_dir, "shop_orders"))
    _run_to_end(order_streams.start_monthly_stream(stream, f"{work}/table", f"{work}/checkpoint"))
    return spark.read.parquet(f"{work}/table")


def stream_overdue_orders(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Stream the order rows and alert once for each order that passes its estimate undelivered."""
    work = target_dir or new_work_dir(spark, "stream-overdue")
    stream = order_streams.read_order_stream(spark, table_path(spark, source_dir, "shop_orders"))
    _run_to_end(overdue.start_overdue_stream(stream, f"{work}/alerts", f"{work}/checkpoint"))
    return spark.read.schema(overdue.ALERT).parquet(f"{work}/alerts")


def stream_top_products(spark: SparkSession, source_dir: str, target_dir: str | None = None) -> DataFrame:
    """Stream the order items into a list of best-selling products, in memory of bounded size."""
    work = target_dir or new_work_dir(spark, "stream-top-products")
    path = table_path(spark, source_dir, "order_items")
    stream = order_streams.read_order_stream(spark, path, schema=RAW_SCHEMAS["order_items"])
    _run_to_end(best_sellers.start_top_products_stream(stream, f"{work}/summary", f"{work}/checkpoint"))
    return best_sellers.top_products(spark, f"{work}/summary")


# -- risk model --------------------------------------------------------------------------------


def late_delivery_risk_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train the late-delivery model on delivered orders and score the open orders."""
    return risk.score_open_orders(_fct(spark, source_dir), new_work_dir(spark, "risk-model"))
