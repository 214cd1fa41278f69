"""The command line: listing, storing where it is told to, and exit codes."""

from __future__ import annotations

import os
import tempfile

import pytest

from tidemart import jobs
from tidemart.__main__ import available_jobs, main
from tidemart.schemas import RAW_SCHEMAS
from tidemart.sinks import warehouse


def test_list_names_every_job_with_a_description(capsys):
    assert main(["--list"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert len(lines) == len(available_jobs())
    assert all(len(line.split(None, 1)) == 2 for line in lines)
    assert any(line.startswith("build_marts ") for line in lines)


def test_second_landing_skips_and_stopped_stream_resumes(spark, sf001, capsys):
    target = tempfile.mkdtemp(prefix="cli-")
    for action in ("landed", "skipped"):
        assert main(["land_raw_sources", sf001, "--target", f"{target}/area"]) == 0
        assert capsys.readouterr().out.count(f"|{action}") == len(RAW_SCHEMAS)
    for _ in range(2):
        assert main(["stream_dedup_orders", f"{target}/area/raw", "--target", f"{target}/stream"]) == 0
    rows = spark.read.parquet(f"{target}/stream/sink")
    assert rows.count() == rows.select("order_id").distinct().count() > 0


def test_import_of_exports_under_their_own_names(spark, sf001, capsys):
    exports, target = tempfile.mkdtemp(prefix="exports-"), tempfile.mkdtemp(prefix="cli-")
    for name in RAW_SCHEMAS:
        rows = spark.read.parquet(f"{sf001}/{name}.parquet").limit(5).toPandas()
        rows.to_csv(os.path.join(exports, f"shop_{name}_dataset.csv"), index=False)
    options = [f"--file={name}=shop_{name}_dataset.csv" for name in RAW_SCHEMAS]
    assert main(["import_csv_exports", exports, "--target", target, *options]) == 0
    assert jobs.order_status_summary(spark, target).count() > 0
    with pytest.raises(ValueError, match="no such table: shop"):
        main(["import_csv_exports", exports, "--target", target, "--file", "shop=x.csv"])


def test_failed_build_exits_with_one(spark, sf001, monkeypatch):
    target = tempfile.mkdtemp(prefix="cli-")
    seen = []
    build = jobs.pipeline.build_marts

    def watched(*args, **options):
        seen.append(spark.table("marts.run_status").first()["status"])
        return build(*args, **options)

    monkeypatch.setattr(jobs.pipeline, "build_marts", watched)
    code = main(["build_marts", sf001, "--target", target])
    failed = spark.read.parquet(f"{target}/quality_report").where("status = 'error'").count()
    assert seen == ["running"] and code == (1 if failed else 0)
    assert spark.table("marts.run_status").first()["status"] == ("failed" if failed else "succeeded")
    for status, expected in (("failed", 1), ("succeeded", 0)):
        monkeypatch.setattr(jobs, "build_marts", _build_ending_with(status))
        assert main(["build_marts", sf001, "--target", target]) == expected


def _build_ending_with(status):
    def build_marts(spark, source_dir, target_dir=None):
        """Stand-in that only stores a status."""
        jobs._store_run_status(spark, target_dir, status, 0)
        return spark.range(1)

    build_marts.__module__ = jobs.__name__
    return build_marts


def test_database_load_passes_checked_rows_and_login(spark, sf001, monkeypatch):
    calls = []
    monkeypatch.setattr(warehouse, "load_jdbc", lambda rows, url, table, properties: calls.append((url, table, properties)) or rows.count())
    monkeypatch.setenv("JDBC_USER", "loader")
    assert main(["load_database", sf001, "--url", "jdbc:example:shop", "--table", "enriched"]) == 0
    assert calls == [("jdbc:example:shop", "enriched", {"batchsize": "10000", "user": "loader"})]
    monkeypatch.setattr(jobs.contracts, "contract_violation_count", lambda rows: 3)
    with pytest.raises(warehouse.ContractViolation):
        jobs.load_database(spark, sf001, "jdbc:example:shop")
    with pytest.raises(SystemExit):
        main(["load_database", sf001])
    with pytest.raises(SystemExit):
        main(["agg_monthly_orders", sf001, "--target", "/nowhere"])
