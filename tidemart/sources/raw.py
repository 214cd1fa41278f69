"""Readers for the raw marketplace tables.

A source folder holds one dataset per table, either ``<name>.parquet`` (a file
or a folder of part files) or a folder ``<name>`` as written by
:func:`tidemart.sources.landing.land_raw_sources`. Every read applies the
declared schema from :mod:`tidemart.schemas`; nothing is inferred.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from tidemart.functions.columns import sql
from tidemart.schemas import RAW_SCHEMAS


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


def table_path(spark: SparkSession, root: str, name: str) -> str:
    """Locate table ``name`` under ``root`` (``<name>.parquet`` or ``<name>``)."""
    root = root.rstrip("/")
    for candidate in (f"{root}/{name}.parquet", f"{root}/{name}"):
        if _exists(spark, candidate):
            return candidate
    raise FileNotFoundError(f"table {name!r} not found under {root!r}")


def read_raw_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw Parquet table with its declared schema."""
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(table_path(spark, root, name))


# Review messages carry quoted line breaks, so that table is read as multi-line
# CSV. One task reads each such file whole: large exports of it should come as a
# folder of many files.
_MULTILINE_CSV = {"order_reviews"}


def read_csv_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one raw table exported as CSV with a header, using its declared types.

    Columns are matched by header name, not by position: the header is read
    first (one line, no inference), the declared types are arranged in the
    file's column order, Spark checks the header against them
    (``enforceSchema=false``), and the result is returned in declared order.
    Declared columns missing from the file are NULL; unknown ones are dropped.
    Zip prefixes stay text, keeping leading zeros. Malformed values become NULL.
    Quotes inside quoted fields are doubled; backslashes are ordinary characters.
    """
    declared = RAW_SCHEMAS[name]
    header = spark.read.option("header", "true").csv(path).columns
    by_name = {f.name: f for f in declared.fields}
    in_file_order = StructType(
        [by_name.get(col, StructField(col, StringType(), True)) for col in header]
    )
    reader = (
        spark.read.schema(in_file_order)
        .option("header", "true")
        .option("enforceSchema", "false")
        .option("mode", "PERMISSIVE")
        .option("escape", '"')
    )
    if name in _MULTILINE_CSV:
        reader = reader.option("multiLine", "true")
    frame = reader.csv(path)
    return frame.select(
        *[
            f.name if f.name in header else sql(f"CAST(NULL AS {f.dataType.simpleString()})", f.name)
            for f in declared.fields
        ]
    )


@dataclass(frozen=True)
class RawSources:
    """The eight raw tables the enrichment reads."""

    shop_orders: DataFrame
    order_items: DataFrame
    products: DataFrame
    category_translation: DataFrame
    buyers: DataFrame
    sellers: DataFrame
    order_payments: DataFrame
    order_reviews: DataFrame

    def replace(self, **tables: DataFrame) -> RawSources:
        """A copy with some tables swapped, e.g. a batch of orders."""
        current = {name: getattr(self, name) for name in self.__dataclass_fields__}
        current.update(tables)
        return RawSources(**current)


def read_sources(spark: SparkSession, root: str) -> RawSources:
    """Read the eight enrichment inputs from a source folder."""
    return RawSources(
        **{name: read_raw_table(spark, root, name) for name in RawSources.__dataclass_fields__}
    )


def read_csv_sources(
    spark: SparkSession, root: str, file_names: dict[str, str] | None = None
) -> RawSources:
    """Read the eight enrichment inputs from CSV exports in ``root``.

    Each table is read from ``<name>.csv`` unless ``file_names`` maps the table
    name to another file (or folder) name, as exports often use their own.
    """
    names = file_names or {}
    root = root.rstrip("/")
    return RawSources(
        **{
            name: read_csv_table(spark, f"{root}/{names.get(name, name + '.csv')}", name)
            for name in RawSources.__dataclass_fields__
        }
    )
