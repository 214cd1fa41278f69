"""Reading input tables and cutting lineage through the shared checkpoint folder."""

from __future__ import annotations

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from tidemart.session import new_work_dir


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``<folder>/<name>.parquet``, a single file or a folder of part files."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def new_shared_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder on shared storage, removed when the application ends."""
    path = new_work_dir(spark, label)
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    files.mkdirs(hadoop_path)
    files.deleteOnExit(hadoop_path)
    return path


def arrow_address(path: str) -> str:
    """``path`` as pyarrow names it: Hadoop writes ``s3a://`` and ``s3n://`` for what is ``s3://`` elsewhere."""
    scheme, found, rest = path.partition("://")
    return f"s3://{rest}" if found and scheme in ("s3a", "s3n") else path


def open_store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system that holds ``path``, and its name there; for reading and writing inside tasks."""
    return fs.FileSystem.from_uri(arrow_address(path))


def stage(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to shared storage as Parquet and return what was written.

    Later plans read the files and so neither recompute ``df`` nor depend on the
    executors that computed it.
    """
    path = new_shared_dir(df.sparkSession, label) + "/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
