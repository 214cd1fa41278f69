"""Key-based upsert into a partitioned Parquet table, without a table format.

A merge rewrites only the partitions it touches. The affected partitions are
those of the incoming rows plus those holding a stored row whose key is
incoming (a row may move between partitions). For each affected partition the
new content is: the stored rows whose key is not incoming, plus the incoming
rows. Keys alone tell which partitions those are and how many of their rows stay;
whole stored rows are read only where some stay. These rows are staged under the
shared work area and then written back with the incoming ones by dynamic partition
overwrite, so partitions not touched are never rewritten. Partitions that lost
their last row are overwritten with no rows. A
merge that was cut short is completed by repeating it, and repeating a whole one
gives the same table.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemart.session import new_work_dir
from tidemart.sinks.files import delete_own_path, path_exists


def _write(rows: DataFrame, path: str, key: str, partition_by: Sequence[str]) -> None:
    """Overwrite the partitions that ``rows`` has; each task writes to one or a few of them."""
    (
        rows.repartitionByRange(*partition_by, key)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def upsert_partitioned(
    spark: SparkSession,
    updates: DataFrame,
    table_dir: str,
    key: str,
    partition_by: Sequence[str],
) -> None:
    """Merge ``updates`` into the Parquet table at ``table_dir`` by ``key``.

    Matching keys are replaced, new keys inserted, nothing is deleted. If the
    table does not exist yet it is created from ``updates``. ``updates`` must
    hold at most one row per key.
    """
    if not path_exists(spark, table_dir):
        _write(updates, table_dir, key, partition_by)
        return
    columns, schema = updates.columns, updates.schema
    work = new_work_dir(spark, "merge-staging")

    def staged(rows: DataFrame, name: str) -> DataFrame:
        rows.write.option("compression", "zstd").parquet(f"{work}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{work}/{name}")

    def among(rows: DataFrame, partitions: DataFrame, how: str) -> DataFrame:
        same = [rows[c].eqNullSafe(partitions[c]) for c in partition_by]
        return rows.join(F.broadcast(partitions), reduce(and_, same), how)

    incoming = staged(updates, "incoming")
    stored = spark.read.schema(schema).parquet(table_dir)
    keys = incoming.select(key)
    matched = stored.select(key, *partition_by).join(keys.withColumn("_replaced", F.lit(True)), on=key, how="left")
    counts = [F.count("_replaced").alias("_replaced"), F.count("*").alias("_rows")]
    held = staged(matched.groupBy(*partition_by).agg(*counts), "held")
    arriving = staged(incoming.select(*partition_by).distinct(), "arriving")

    lost = held.where("_replaced > 0").select(*partition_by)
    affected = lost.unionByName(arriving).distinct()
    partly = among(held.where("_rows > _replaced"), affected, "left_semi").select(*partition_by)
    merged = incoming
    if not partly.isEmpty():
        kept = among(stored, partly, "left_semi").join(keys, on=key, how="left_anti").select(*columns)
        merged = incoming.unionByName(staged(kept, "kept"))

    emptied = among(held.where("_rows = _replaced"), arriving, "left_anti").select(*partition_by)
    folders = []
    if not emptied.isEmpty():
        folder = F.regexp_extract("_metadata.file_path", "^(.*)/[^/]*$", 1).alias("folder")
        folders = among(stored.select(*partition_by, folder), emptied, "left_semi").select("folder").distinct().collect()
    _write(merged, table_dir, key, partition_by)
    nothing = incoming.drop(*partition_by).limit(0)
    for row in folders:
        nothing.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(row["folder"])
    delete_own_path(spark, work)
