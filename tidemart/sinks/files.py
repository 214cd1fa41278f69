"""File sinks: whole-table Parquet writes, publishing, partitioned and clustered layouts.

Every write replaces its target as one Spark overwrite, so stale part files of
earlier runs never survive. Where the contract is "keep the old data if the new
data cannot be built", the new rows are first written to a staging folder
under the shared work area; only when that succeeds is the target overwritten
from the staged copy.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tidemart.session import new_work_dir


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


def has_data(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a file or a folder with any file or folder that Spark would read."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hadoop_path):
        return False
    if fs.getFileStatus(hadoop_path).isFile():
        return True
    return any(not s.getPath().getName().startswith(("_", ".")) for s in fs.listStatus(hadoop_path))


def move_own_path(spark: SparkSession, source: str, target: str) -> None:
    """Rename a folder this process created in the same run; an empty ``target`` folder takes its files."""
    jvm = spark.sparkContext._jvm
    old, new = jvm.org.apache.hadoop.fs.Path(source), jvm.org.apache.hadoop.fs.Path(target)
    fs = old.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(new):
        moved = all(fs.rename(s.getPath(), jvm.org.apache.hadoop.fs.Path(new, s.getPath().getName()))
                    for s in fs.listStatus(old) if not s.getPath().getName().startswith(("_", ".")))
        fs.delete(old, True)
    else:
        moved = fs.rename(old, new)
    if not moved:
        raise OSError(f"could not move {source} to {target}")


def delete_own_path(spark: SparkSession, path: str) -> None:
    """Remove a folder this process created in the same run (staging only)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.delete(hadoop_path, True)


@dataclass(frozen=True)
class WriteReport:
    path: str
    rows_written: int


def write_parquet(df: DataFrame, path: str, files: int | None = None) -> WriteReport:
    """Overwrite ``path`` with ``df`` as Snappy Parquet and report the rows written.

    ``files`` fixes the number of output files with a round-robin repartition;
    by default the plan's own partitioning decides, avoiding an extra shuffle.
    The row count is observed during the write itself, so the data is not
    computed twice.
    """
    observation = Observation("rows_written")
    counted = df.observe(observation, F.count(F.lit(1)).alias("rows"))
    if files:
        counted = counted.repartition(files)
    counted.write.mode("overwrite").option("compression", "snappy").parquet(path)
    return WriteReport(path, int(observation.get["rows"]))


def publish_parquet(spark: SparkSession, df: DataFrame, target: str) -> WriteReport:
    """Replace the whole ``target`` folder with ``df``, keeping it if ``df`` fails.

    The rows are staged under the shared work area first. Only after the staged
    write commits is ``target`` overwritten from it, so an error while building
    the rows leaves the earlier publication in place, and an overwrite removes
    every earlier file, including part files with other names.
    """
    staging = new_work_dir(spark, "publish-staging")
    staged = write_parquet(df, staging)
    copied = write_parquet(spark.read.parquet(staging), target)
    delete_own_path(spark, staging)
    if copied.rows_written != staged.rows_written:
        raise RuntimeError(
            f"published {copied.rows_written} rows, staged {staged.rows_written}"
        )
    return copied


def write_month_partitioned(
    df: DataFrame, path: str, tie_breaker: str = "order_item_key", keep_other_months: bool = False
) -> WriteReport:
    """Store ``df`` with one folder per (order_purchase_year, order_purchase_month).

    Rows are range-partitioned on the month and then ``tie_breaker`` first: each
    task writes files for one or a few adjacent months instead of every task
    writing a small file into every month, and a large month is split over
    several tasks by the sampled ranges rather than landing on one. The whole
    table is replaced, or, with ``keep_other_months``, only the months that ``df``
    has. A reader filtering on year and month touches only the matching folders.
    """
    keys = ["order_purchase_year", "order_purchase_month"]
    observation = Observation("rows_written")
    (
        df.repartitionByRange(*keys, tie_breaker)
        .observe(observation, F.count(F.lit(1)).alias("rows"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic" if keep_other_months else "static")
        .partitionBy(*keys)
        .parquet(path)
    )
    return WriteReport(path, int(observation.get["rows"]))


def write_day_clustered(
    df: DataFrame,
    path: str,
    cluster_by: tuple[str, ...] = ("customer_state", "product_category_name_english"),
    day_column: str = "order_purchase_date",
    tie_breaker: str = "order_item_key",
) -> WriteReport:
    """Store ``df`` with one folder per purchase day, rows sorted by ``cluster_by`` inside.

    Rows are range-partitioned on (day, clustering columns, ``tie_breaker``), so
    a busy day, or even one busy (day, state, category), is split over several
    tasks whose files cover disjoint, ordered ranges, and
    then sorted within each task. Sorted files carry tight Parquet min/max
    statistics per row group, so reads filtered on the clustering columns skip
    data. The whole table is replaced.
    """
    observation = Observation("rows_written")
    (
        df.repartitionByRange(day_column, *cluster_by, tie_breaker)
        .sortWithinPartitions(day_column, *cluster_by)
        .observe(observation, F.count(F.lit(1)).alias("rows"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy(day_column)
        .parquet(path)
    )
    return WriteReport(path, int(observation.get["rows"]))


def write_multi_clustered(
    df: DataFrame,
    path: str,
    cluster_by: tuple[str, ...] = ("customer_state", "product_category_name_english", "order_purchase_date"),
    files: int = 64,
    tie_breaker: str = "order_item_key",
) -> WriteReport:
    """Store ``df`` so that a filter on any one column of ``cluster_by`` skips most files.

    Rows follow a Z-shaped curve: the bits of their places in each column are
    interleaved, so rows near each other on the curve are near in every column. Places
    are quarters, eighths and so on of the rows, taken from counts per value, so a
    value with most of the rows gets most of the files. Each file covers a short
    stretch of the curve and has narrow bounds in all columns, which Parquet readers
    compare with their filters.
    """
    bits = max(1, (max(2, files) - 1).bit_length())
    placed = df
    for i, column in enumerate(cluster_by):
        counts = df.groupBy(F.col(column).alias("_value")).agg(F.count("*").alias("_n"))
        upto = "sum(_n) OVER (ORDER BY _value ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - _n / 2"
        place = F.expr(f"CAST(({upto}) * {1 << bits} / sum(_n) OVER () AS BIGINT)").alias(f"_place_{i}")
        places = counts.select("_value", place)
        placed = placed.join(places, F.col(column).eqNullSafe(F.col("_value")), "left").drop("_value")
    curve = " + ".join(
        f"shiftleft(shiftright(_place_{i}, {bit}) & 1L, {bit * len(cluster_by) + len(cluster_by) - 1 - i})"
        for i in range(len(cluster_by)) for bit in range(bits)
    )
    observation = Observation("rows_written")
    (
        placed.withColumn("_curve", F.expr(curve))
        .repartitionByRange(files, "_curve", tie_breaker)
        .sortWithinPartitions("_curve", *cluster_by)
        .select(*df.columns)
        .observe(observation, F.count(F.lit(1)).alias("rows"))
        .write.mode("overwrite")
        .parquet(path)
    )
    return WriteReport(path, int(observation.get["rows"]))
