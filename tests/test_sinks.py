"""Sinks: layouts, replacement on rerun, validated loads, landing and upserts."""

from __future__ import annotations

import glob
import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, duck_for
from tidemart import jobs
from tidemart.operators import merge
from tidemart.operators.merge import upsert_partitioned
from tidemart.plans import enrich, models
from tidemart.schemas import FACT, RAW_SCHEMAS
from tidemart.sinks import files, warehouse
from tidemart.sources.landing import land_raw_sources
from tidemart.sources.raw import read_raw_table


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="module")
def fact_rows(small):
    return duck_for(small).execute(models.FCT_ORDERS_SQL).fetchall()


def fresh() -> str:
    return tempfile.mkdtemp(prefix="sink-")


def test_month_partitions_prune_and_rerun_replaces(spark, small, fact_rows):
    target = os.path.join(fresh(), "fct")
    for _ in range(2):
        stored = jobs.write_month_partitioned_fact(spark, small, target)
    assert_same_rows(stored, fact_rows)
    months = {(r[6], r[7]) for r in fact_rows}
    folders = glob.glob(os.path.join(target, "order_purchase_year=*", "order_purchase_month=*"))
    assert len(folders) == len(months)
    year, month = sorted(months)[0]
    one_month = spark.read.schema(FACT).parquet(target).where(
        (F.col("order_purchase_year") == year) & (F.col("order_purchase_month") == month)
    )
    plan = one_month._jdf.queryExecution().executedPlan().toString()
    pruning = plan[plan.index("PartitionFilters") :].split("]")[0]
    assert "order_purchase_month#" in pruning
    assert one_month.count() == sum(1 for r in fact_rows if (r[6], r[7]) == (year, month))


def test_day_clustered_files_are_sorted(spark, small, fact_rows):
    target = os.path.join(fresh(), "fct")
    stored = jobs.write_clustered_fact(spark, small, target)
    assert_same_rows(stored, fact_rows)
    days = {r[5] for r in fact_rows}
    assert len(glob.glob(os.path.join(target, "order_purchase_date=*"))) == len(days)
    for path in glob.glob(os.path.join(target, "order_purchase_date=*", "*.parquet")):
        table = pq.read_table(path, columns=["customer_state", "product_category_name_english"])
        keys = [
            (s is not None, s or "", c is not None, c or "")
            for s, c in zip(
                table.column(0).to_pylist(), table.column(1).to_pylist()
            )
        ]
        assert keys == sorted(keys)


def test_bucketed_table_needs_no_shuffle_on_state(spark, small, fact_rows):
    stored = jobs.write_bucketed_fact(spark, small, buckets=4, table="fct_bucketed_test", target_dir=fresh())
    assert_same_rows(stored, fact_rows)
    detail = {r[0]: r[1] for r in spark.sql("DESCRIBE TABLE EXTENDED fct_bucketed_test").collect()}
    assert detail["Num Buckets"] == "4"
    assert "customer_state" in detail["Bucket Columns"]
    assert "order_purchase_date" in detail["Sort Columns"]
    per_state = spark.table("fct_bucketed_test").groupBy("customer_state").count()
    plan = per_state._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan


def test_publish_replaces_stale_files_and_keeps_old_on_failure(spark, small):
    target = os.path.join(fresh(), "processed")
    first = jobs.publish_enriched(spark, small, target)
    stale = os.path.join(target, "part-99999-stale.snappy.parquet")
    first.limit(5).toPandas().to_parquet(stale)
    published = jobs.publish_enriched(spark, small, target)
    expected = duck_for(small).execute(enrich.ENRICH_ORDERS_SQL).fetchall()
    assert_same_rows(published, expected)
    assert not os.path.exists(stale)

    broken = spark.range(3).select(F.assert_true(F.col("id") < 0).alias("boom"))
    with pytest.raises(Exception):
        files.publish_parquet(spark, broken, target)
    assert_same_rows(warehouse.read_published(spark, target), expected)


def test_warehouse_load_refuses_bad_rows_and_keeps_table(spark, small):
    work = fresh()
    loaded = jobs.load_warehouse_table(spark, small, work)
    expected = duck_for(small).execute(enrich.ENRICH_ORDERS_SQL).fetchall()
    assert_same_rows(loaded, expected)

    bad_prefix = os.path.join(work, "bad")
    good = warehouse.read_published(spark, os.path.join(work, "processed"))
    # A made-up state code longer than the column allows.
    bad = good.limit(3).withColumn("customer_state", F.lit("TOO_LONG"))
    files.write_parquet(good.unionByName(bad), bad_prefix)
    with pytest.raises(warehouse.ContractViolation):
        warehouse.load_warehouse_table(spark, bad_prefix, namespace="warehouse")
    assert_same_rows(spark.table("warehouse.orders_enriched"), expected)


def test_jdbc_truncate_and_reload(spark, tmp_path):
    url = "jdbc:derby:memory:tidemart_test;create=true"
    df = spark.createDataFrame([("a", 1.5), ("b", None)], "payment_type string, payment_value double")
    props = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}
    assert warehouse.load_jdbc(df, url, "payments", props) == 2
    assert warehouse.load_jdbc(df.limit(1), url, "payments", props) == 1
    back = spark.read.jdbc(url, "payments", properties=props)
    assert back.count() == 1


def test_landing_skips_landed_tables(spark, small):
    area = fresh()
    tables = {name: read_raw_table(spark, small, name) for name in RAW_SCHEMAS}
    first = {r["source_table"]: (r["action"], r["rows"]) for r in land_raw_sources(spark, tables, area).collect()}
    assert {a for a, _ in first.values()} == {"landed"} and len(first) == 9
    counts = {name: df.count() for name, df in tables.items()}
    assert {n: rows for n, (_, rows) in first.items()} == counts
    marker = os.path.join(area, "raw", "sellers", "_SUCCESS")
    before = os.path.getmtime(marker)
    second = land_raw_sources(spark, tables, area).collect()
    assert {r["action"] for r in second} == {"skipped"}
    assert {r["source_table"]: r["rows"] for r in second} == counts
    assert os.path.getmtime(marker) == before
    stored = spark.read.parquet(os.path.join(area, "raw", "shop_orders"))
    assert stored.exceptAll(tables["shop_orders"]).count() == 0
    assert tables["shop_orders"].exceptAll(stored).count() == 0


def test_landing_keeps_a_table_stored_without_a_marker(spark):
    area = fresh()
    spark.range(3).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{area}/raw/t")
    report = land_raw_sources(spark, {"t": spark.range(9), "new": spark.range(4)}, area).collect()
    assert [tuple(r) for r in report] == [("t", "skipped", 3), ("new", "landed", 4)]
    assert spark.read.parquet(f"{area}/raw/t").count() == 3
    assert sorted(n for n in os.listdir(f"{area}/raw") if not n.startswith(".")) == ["new", "t"]


def test_upsert_moves_a_key_out_of_a_month_of_its_own(spark):
    target = f"{fresh()}/table"
    schema = "k string, v int, month int"

    def merge_rows(rows):
        upsert_partitioned(spark, spark.createDataFrame(rows, schema), target, "k", ["month"])

    merge_rows([("a", 1, 1), ("b", 1, 2)])
    for _ in range(2):
        merge_rows([("a", 2, 2), ("c", 2, 3)])
        stored = spark.read.schema(schema).parquet(target)
        assert sorted(map(tuple, stored.collect())) == [("a", 2, 2), ("b", 1, 2), ("c", 2, 3)]


def test_upsert_stages_no_stored_rows_when_all_are_replaced(spark, monkeypatch):
    staged, delete = [], merge.delete_own_path

    def count_and_delete(session, path):
        staged.append(sum(spark.read.parquet(f"{path}/{name}").count() for name in os.listdir(path)))
        delete(session, path)

    monkeypatch.setattr(merge, "delete_own_path", count_and_delete)
    target = f"{fresh()}/table"
    for value in (1, 2):
        rows = spark.range(100).selectExpr("CAST(id AS STRING) AS k", f"{value} AS v", "1 AS month")
        merge.upsert_partitioned(spark, rows, target, "k", ["month"])
    assert staged[-1] < 110
    assert spark.read.parquet(target).where("v = 2").count() == spark.read.parquet(target).count() == 100


def test_upsert_keeps_other_rows_of_a_partition_without_value(spark):
    target, schema = f"{fresh()}/table", "k string, v int, month int"
    for rows in ([("a", 1, None), ("b", 1, None)], [("a", 2, None)]):
        upsert_partitioned(spark, spark.createDataFrame(rows, schema), target, "k", ["month"])
    stored = spark.read.schema(schema).parquet(target)
    assert sorted(map(tuple, stored.collect())) == [("a", 2, None), ("b", 1, None)]


def test_partitioned_writers_report_stored_rows(spark, small):
    fact = jobs._fct(spark, small)
    for write in (files.write_month_partitioned, files.write_day_clustered):
        report = write(fact, f"{fresh()}/fact")
        assert report.rows_written == spark.read.parquet(report.path).count()


def test_upsert_matches_full_fact_and_is_idempotent(spark, small, fact_rows):
    target = os.path.join(fresh(), "fct")
    merged = jobs.upsert_fact_orders(spark, small, target)
    assert_same_rows(merged, fact_rows)
    again = jobs.upsert_fact_orders(spark, small, target)
    assert_same_rows(again, fact_rows)


def test_multi_clustered_files_are_skipped_by_state_and_by_category(spark, sf01):
    """A filter on either column alone reads far fewer files than with the layout by day."""
    by_curve, by_day = os.path.join(fresh(), "curve"), os.path.join(fresh(), "day")
    stored = jobs.write_multi_clustered_fact(spark, sf01, by_curve)
    assert_same_rows(stored, duck_for(sf01).execute(models.FCT_ORDERS_SQL).fetchall())
    jobs.write_clustered_fact(spark, sf01, by_day)

    def files_read(folder, column, value):
        """Share of the files whose bounds of ``column`` admit ``value``."""
        paths = glob.glob(f"{folder}/**/*.parquet", recursive=True)
        hits = 0
        for path in paths:
            footer = pq.ParquetFile(path).metadata
            bounds = [g.column(i).statistics for g in map(footer.row_group, range(footer.num_row_groups))
                      for i in range(g.num_columns) if g.column(i).path_in_schema == column]
            hits += any(b.has_min_max and b.min <= value <= b.max for b in bounds)
        return hits, len(paths)

    rows = stored.groupBy("customer_state").count().orderBy("count").collect()
    for column, value in (("customer_state", rows[len(rows) // 2][0]), ("product_category_name_english", "toys")):
        (curve, curve_files), (day, _) = files_read(by_curve, column, value), files_read(by_day, column, value)
        assert curve <= 0.6 * curve_files and curve < day / 4, (column, curve, curve_files, day)
