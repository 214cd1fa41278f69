"""Session settings and the shared work area.

Jobs never pick machine-local scratch space. Anything written only to cut a
lineage or to stage a replacement goes under the shared folder the cluster names
in ``spark.checkpoint.dir``; a folder is created there per run.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on. Adaptive execution re-plans joins from runtime
# sizes (broadcast only when a side is measured small), coalesces small shuffle
# partitions towards 256 MB and splits skewed join partitions - even when that
# costs an extra shuffle - so one hot key (a seller with a tenth of all items, an
# order repeated many times) cannot pin a whole join on one task.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.compression.codec": "snappy",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(
    app_name: str = "tidemart",
    master: str | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create or fetch a session with the recommended settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


class MissingCheckpointDir(RuntimeError):
    """``spark.checkpoint.dir`` must name shared storage before jobs can stage data."""


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared folder named by ``spark.checkpoint.dir``.

    The folder must be on storage every executor can reach; jobs never fall back
    to a machine-local temporary folder. Tests on one machine set the setting
    themselves when the environment leaves it unset.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise MissingCheckpointDir(
            "set spark.checkpoint.dir to a shared folder (for example on HDFS or S3)"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` with a reliable checkpoint in the shared checkpoint folder.

    The result is read back from the checkpoint files, so later plans do not
    recompute ``df`` and a lost executor does not force its recomputation.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, run-unique folder under the shared checkpoint root."""
    return f"{checkpoint_root(spark)}/tidemart/{label}-{uuid.uuid4().hex[:12]}"


def stage_parquet(df: DataFrame, label: str) -> DataFrame:
    """Store ``df`` as Parquet in the shared checkpoint folder and return what was stored.

    Like :func:`cut_lineage`, but readers take only the columns and row groups that
    they need. The files go when the application ends.
    """
    spark, path = df.sparkSession, new_work_dir(df.sparkSession, label)
    df.write.option("compression", "zstd").parquet(path)
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(folder)
    return spark.read.schema(df.schema).parquet(path)


def output_dir(spark: SparkSession, label: str, source_dir: str) -> str:
    """The default place of a job's output: the same on every run over ``source_dir``, so a rerun replaces it."""
    source = hashlib.sha256(source_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{checkpoint_root(spark)}/tidemart/{label}-of-{source}"
