"""Full refresh: raw tables to enriched table, staging view, fact, dimensions, marts, checks.

``build_marts`` is the single entry point of a nightly run. Each model is a
table replaced in full, so a run stopped part way and started again converges
to the same tables as an uninterrupted run. The enriched table and the fact are
written once and read back, which also cuts the lineage: the dimensions read
the stored enriched rows and the marts read the stored fact, instead of
recomputing the joins for every model.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tidemart.operators.quality import MODEL_CHECKS, QualityGateFailed, failing_errors, run_checks
from tidemart.plans import enrich, models
from tidemart.schemas import ENRICHED
from tidemart.sinks.files import write_parquet
from tidemart.sinks.warehouse import ensure_namespace
from tidemart.sources.raw import RawSources

log = logging.getLogger(__name__)

MODEL_ORDER = (
    "orders_enriched",
    "stg_orders",
    "fct_orders",
    "dim_product",
    "dim_customer",
    "dim_seller",
    "dim_date",
    "agg_monthly_orders",
    "agg_category_performance",
    "agg_delivery_performance",
    "agg_payment_analysis",
)

DIMENSIONS = {
    "dim_product": models.dim_product,
    "dim_customer": models.dim_customer,
    "dim_seller": models.dim_seller,
    "dim_date": models.dim_date,
}

MARTS = {
    "agg_monthly_orders": models.agg_monthly_orders,
    "agg_category_performance": models.agg_category_performance,
    "agg_delivery_performance": models.agg_delivery_performance,
    "agg_payment_analysis": models.agg_payment_analysis,
}


@dataclass
class BuildResult:
    namespace: str
    row_counts: dict[str, int] = field(default_factory=dict)
    checks: list = field(default_factory=list)

    @property
    def failed_checks(self) -> list:
        return failing_errors(self.checks)

    @property
    def succeeded(self) -> bool:
        return not self.failed_checks


def _save_table(df: DataFrame, name: str, location: str) -> int:
    """Replace catalog table ``name`` (stored at ``location``) and return its row count."""
    observation = Observation(f"rows:{name}")
    (
        df.observe(observation, F.count(F.lit(1)).alias("rows"))
        .write.mode("overwrite")
        .format("parquet")
        .option("path", location)
        .saveAsTable(name)
    )
    return int(observation.get["rows"])


def stg_view_sql(source_table: str) -> str:
    """SQL text of the staging view: every enriched column cast to its type."""
    casts = ", ".join(
        f"try_cast(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`" for f in ENRICHED.fields
    )
    return f"SELECT {casts} FROM {source_table}"


def build_marts(
    spark: SparkSession,
    sources: RawSources,
    target_dir: str,
    namespace: str = "marts",
    fail_on_error: bool = True,
) -> BuildResult:
    """Rebuild every model from ``sources`` into ``namespace`` stored under ``target_dir``.

    Returns the row count of each model and the check report. When a check of
    severity ``error`` fails and ``fail_on_error`` is set, ``QualityGateFailed``
    is raised after the report is stored, so the failing rows can be inspected.
    """
    target_dir = target_dir.rstrip("/")
    ensure_namespace(spark, namespace, f"{target_dir}/{namespace}.db")
    result = BuildResult(namespace)

    def qualified(name: str) -> str:
        return f"`{namespace}`.`{name}`"

    enriched_path = f"{target_dir}/orders_enriched"
    result.row_counts["orders_enriched"] = write_parquet(
        enrich.enrich_orders(sources), enriched_path
    ).rows_written
    spark.sql(f"DROP TABLE IF EXISTS {qualified('orders_enriched')}")
    spark.catalog.createTable(
        f"{namespace}.orders_enriched", path=enriched_path, source="parquet", schema=ENRICHED
    )

    spark.sql(
        f"CREATE OR REPLACE VIEW {qualified('stg_orders')} AS "
        + stg_view_sql(qualified("orders_enriched"))
    )
    stg = spark.table(qualified("stg_orders"))
    result.row_counts["stg_orders"] = result.row_counts["orders_enriched"]

    result.row_counts["fct_orders"] = _save_table(
        models.fct_orders(stg), qualified("fct_orders"), f"{target_dir}/fct_orders"
    )
    build_from_fact(spark, result, target_dir, stg, spark.table(qualified("fct_orders")))
    if result.failed_checks and fail_on_error:
        raise QualityGateFailed(_named(result.failed_checks))
    return result


def _named(checks: list) -> str:
    return ", ".join(f"{r['model']}.{r['check_name']}({r['target']})" for r in checks)


def build_from_fact(
    spark: SparkSession, result: BuildResult, target_dir: str, stg: DataFrame, fct: DataFrame
) -> None:
    """Store dimensions, marts and the check report, given the stored staging rows and fact."""

    def qualified(name: str) -> str:
        return f"`{result.namespace}`.`{name}`"

    for name, build in DIMENSIONS.items():
        result.row_counts[name] = _save_table(build(stg), qualified(name), f"{target_dir}/{name}")
    for name, build in MARTS.items():
        result.row_counts[name] = _save_table(build(fct), qualified(name), f"{target_dir}/{name}")

    stored = {name: spark.table(qualified(name)) for name in (*DIMENSIONS, *MARTS)}
    stored |= {"stg_orders": stg, "fct_orders": fct}
    report = run_checks(stored, MODEL_CHECKS)
    _save_table(report, qualified("quality_report"), f"{target_dir}/quality_report")
    result.checks = spark.table(qualified("quality_report")).collect()
    if result.failed_checks:
        log.error("quality gate failed: %s", _named(result.failed_checks))


def row_count_report(spark: SparkSession, result: BuildResult) -> DataFrame:
    """``model, row_count`` for the models of a build, in build order."""
    rows = [(name, int(result.row_counts[name])) for name in MODEL_ORDER]
    return spark.createDataFrame(rows, "model string, row_count bigint")


def _row_counts_sql() -> str:
    from tidemart.plans.models import sql_over_models

    counted = {"orders_enriched": "enriched", "stg_orders": "enriched", "fct_orders": "fact"}
    body = "\nUNION ALL\n".join(
        f"SELECT '{name}' AS model, (SELECT count(*) FROM {counted.get(name, name)})::BIGINT AS row_count"
        for name in MODEL_ORDER
    )
    return sql_over_models(body, *DIMENSIONS, *MARTS)


# Reference statement of the row counts of a build in DuckDB SQL over the raw tables.
BUILD_MARTS_SQL = _row_counts_sql()
