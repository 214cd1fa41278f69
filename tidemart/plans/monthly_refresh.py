"""Incremental refresh: stored tables brought up to date by rewriting only months that changed.

The enriched rows and the fact are stored by purchase month. Each refresh compares
a digest of every month's enriched rows with that of the last refresh; a change
anywhere in the raw tables, a late delivery as well as a corrected product
category, shows there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemart.plans import enrich, models
from tidemart.plans.pipeline import BuildResult, build_from_fact
from tidemart.schemas import ENRICHED, FACT
from tidemart.session import stage_parquet
from tidemart.sinks.files import path_exists, write_month_partitioned
from tidemart.sinks.warehouse import ensure_namespace
from tidemart.sources.raw import RawSources

MONTH = ["order_purchase_year", "order_purchase_month"]
_DIGEST = ["row_count", "digest_1", "digest_2"]


def month_digests(enriched: DataFrame) -> DataFrame:
    """Per purchase month: its rows and two sums of row hashes, whatever the rows' order."""
    columns = ENRICHED.fieldNames()
    filled = F.array(*[F.isnotnull(c) for c in columns])  # Hashing skips nulls; this tells where they are.
    hashes = [F.xxhash64(F.lit(seed), filled, *columns).cast("decimal(38,0)") for seed in (1, 2)]
    sums = [F.sum(h).alias(name) for h, name in zip(hashes, _DIGEST[1:])]
    return enriched.groupBy(*MONTH).agg(F.count("*").alias("row_count"), *sums)


def refresh_changed_months(
    spark: SparkSession, sources: RawSources, target_dir: str, namespace: str = "refreshed"
) -> DataFrame:
    """Bring all tables under ``target_dir`` up to date with ``sources``.

    A month is rebuilt if its enriched rows, repeats counted, differ from those of
    the last refresh; the raw tables are joined once for both the comparison and the
    new files, and the files of other months stay as they are. A month that lost all its orders is emptied. Dimensions,
    marts and the check report follow whenever any month changed. The first refresh
    builds everything. Digests are stored last, so a refresh that was cut short does
    the same months again. Raw rows of one order must be copies.

    Returns ``year_month, row_count, action`` for every month with rows; ``action``
    is ``rebuilt`` or ``kept``.
    """
    target = target_dir.rstrip("/")
    enriched = stage_parquet(enrich.enrich_orders(sources), "enriched")
    now = stage_parquet(month_digests(enriched), "month-digests")
    known = path_exists(spark, f"{target}/month_digests/_SUCCESS")
    before = spark.read.schema(now.schema).parquet(f"{target}/month_digests") if known else now.limit(0)
    found = {tuple(r)[:2]: tuple(r)[2:] for r in now.collect()}
    stored = {tuple(r)[:2]: tuple(r)[2:] for r in before.collect()}
    changed = sorted(month for month in found.keys() | stored.keys() if found.get(month) != stored.get(month))
    if changed:
        _rebuild(spark, enriched, target, namespace, changed, emptied=sorted(stored.keys() - found.keys()))
        now.write.mode("overwrite").parquet(f"{target}/month_digests")
    report = [
        (f"{year:04d}-{month:02d}", digest[0], "rebuilt" if (year, month) in changed else "kept")
        for (year, month), digest in sorted(found.items())
    ]
    return spark.createDataFrame(report, "year_month string, row_count bigint, action string")


def read_by_month(spark: SparkSession, target_dir: str, name: str) -> DataFrame:
    """The stored ``orders_enriched`` or ``fct_orders`` of all months."""
    schema = FACT if name == "fct_orders" else ENRICHED
    return spark.read.schema(schema).parquet(f"{target_dir.rstrip('/')}/{name}").select(*schema.fieldNames())


def _rebuild(
    spark: SparkSession, enriched: DataFrame, target: str, namespace: str, changed: list, emptied: list
) -> None:
    month = F.col("order_purchase_year") * 100 + F.col("order_purchase_month")
    wanted = enriched.where(month.isin([100 * y + m for y, m in changed]))
    fact = models.fct_orders(models.stg_orders(wanted))
    for name, rows, tie_breaker in (("orders_enriched", wanted, "order_id"), ("fct_orders", fact, "order_item_key")):
        write_month_partitioned(rows, f"{target}/{name}", tie_breaker, keep_other_months=True)
        for values in emptied:
            folder = "/".join(f"{column}={value}" for column, value in zip(MONTH, values))
            rows.drop(*MONTH).limit(0).write.mode("overwrite").parquet(f"{target}/{name}/{folder}")

    ensure_namespace(spark, namespace, f"{target}/{namespace}.db")
    stg = models.stg_orders(read_by_month(spark, target, "orders_enriched"))
    build_from_fact(spark, BuildResult(namespace), target, stg, read_by_month(spark, target, "fct_orders"))
