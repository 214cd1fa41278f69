"""Warehouse loads: catalog tables, bucketed tables and JDBC targets.

The warehouse table ``orders_enriched`` is a catalog table in a namespace. A
load validates the published files first; only a clean input empties the table
and loads it, so a bad publication never replaces good data.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tidemart.operators.contracts import contract_violation_count
from tidemart.schemas import ENRICHED, ENRICHED_COLUMNS, FACT_COLUMNS


def ensure_namespace(spark: SparkSession, namespace: str, location: str | None = None) -> None:
    """Create the namespace if absent (optionally at a shared location)."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS `{namespace}`{where}")


def read_published(spark: SparkSession, prefix: str) -> DataFrame:
    """All Parquet files under ``prefix`` (other files ignored), contract columns in order."""
    return (
        spark.read.schema(ENRICHED)
        .option("pathGlobFilter", "*.parquet")
        .option("recursiveFileLookup", "true")
        .parquet(prefix)
        .select(*ENRICHED_COLUMNS)
    )


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """A source table or a built model from the catalog, by (qualified) name."""
    return spark.table(name)


def materialize(
    spark: SparkSession,
    df: DataFrame,
    name: str,
    kind: str = "table",
    location: str | None = None,
) -> None:
    """Publish ``df`` as ``namespace.name``: a view, or a table rebuilt in full.

    The namespace is created if absent. A view is registered as a temporary
    view named after the model (persistent views need SQL text); a table is
    replaced in full, stored at ``location`` when given.
    """
    namespace, _, model = name.rpartition(".")
    if namespace:
        ensure_namespace(spark, namespace)
    if kind == "view":
        df.createOrReplaceTempView(model)
        return
    if kind != "table":
        raise ValueError(f"unknown materialization {kind!r}")
    writer = df.write.mode("overwrite").format("parquet")
    if location:
        writer = writer.option("path", location)
    writer.saveAsTable(name)


class ContractViolation(ValueError):
    """Raised when input breaks the warehouse table's contract; nothing was changed."""


@dataclass(frozen=True)
class LoadReport:
    table: str
    rows_read: int
    rows_loaded: int


def _ddl(schema_fields) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema_fields)


def load_warehouse_table(
    spark: SparkSession,
    published_prefix: str,
    namespace: str = "warehouse",
    table: str = "orders_enriched",
    location: str | None = None,
) -> LoadReport:
    """Validate the published enriched files, then empty and reload the table.

    The load is refused (``ContractViolation``) before anything is emptied if any
    row has no purchase date or a text longer than its column's limit. The table
    is created if absent, then emptied and loaded with the 28
    columns in order, NULLs kept. Emptying and loading are one ``INSERT
    OVERWRITE``, so readers never see a half-empty table. Rows read and rows
    loaded are both reported and must agree.
    """
    incoming = read_published(spark, published_prefix)
    broken = contract_violation_count(incoming)
    if broken:
        raise ContractViolation(f"{broken} contract violations; load refused, table kept")

    ensure_namespace(spark, namespace)
    qualified = f"`{namespace}`.`{table}`"
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {qualified} ({_ddl(ENRICHED.fields)}) USING parquet{where}"
    )
    observation = Observation("rows_read")
    counted = incoming.observe(observation, F.count(F.lit(1)).alias("rows"))
    counted.write.insertInto(qualified, overwrite=True)
    spark.catalog.refreshTable(f"{namespace}.{table}")
    rows_read = int(observation.get["rows"])
    rows_loaded = spark.table(qualified).count()
    if rows_read != rows_loaded:
        raise RuntimeError(f"read {rows_read} rows but the table holds {rows_loaded}")
    return LoadReport(f"{namespace}.{table}", rows_read, rows_loaded)


def save_bucketed(
    df: DataFrame,
    name: str,
    buckets: int,
    bucket_by: str = "customer_state",
    sort_by: str = "order_purchase_date",
    tie_breaker: str = "order_item_key",
    location: str | None = None,
) -> None:
    """Save ``df`` as a catalog table bucketed by ``bucket_by``, sorted by ``sort_by``.

    Later joins and aggregations on the bucket column read the buckets in place
    with no shuffle. Rows are dealt to the writing tasks by ranges of ``sort_by``
    and ``tie_breaker``: the files of a bucket, taken in order, are sorted, and a
    bucket value with most of the rows is written by several tasks. One task still
    reads a whole bucket, which is the price of reading it in place. The table is
    replaced.
    """
    writer = df.select(*FACT_COLUMNS) if set(FACT_COLUMNS) <= set(df.columns) else df
    out = writer.repartitionByRange(sort_by, tie_breaker).write.mode("overwrite").format("parquet").bucketBy(buckets, bucket_by)
    out = out.sortBy(sort_by)
    if location:
        out = out.option("path", location)
    out.saveAsTable(name)


def load_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None) -> int:
    """Truncate and reload an external table over JDBC; returns rows written.

    ``truncate`` keeps the existing table definition (and its grants) instead of
    dropping and recreating it. NULLs travel as NULLs; no text conversion step.
    """
    observation = Observation("jdbc_rows")
    (
        df.observe(observation, F.count(F.lit(1)).alias("rows"))
        .write.mode("overwrite")
        .option("truncate", "true")
        .jdbc(url, table, properties=properties or {})
    )
    return int(observation.get["rows"])
