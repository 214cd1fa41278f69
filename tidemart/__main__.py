"""Command line: run one job over a folder of raw tables.

    python -m tidemart <job> <source_dir> [--output PATH] [--target PATH] [--show N]

Without ``--output`` the first rows are printed; with it the result is written
as Parquet, replacing what is there. ``--target`` says where a job that stores
tables keeps them; given again, a landing skips what is there and a stream
resumes. CSV exports are imported once and then used by every job; ``--file``
names a table's file if it isn't ``<table>.csv``:

    python -m tidemart import_csv_exports /exports --target /data/raw --file shop_orders=orders_2018.csv
    python -m tidemart build_marts /data/raw
    python -m tidemart load_database /data/raw --url jdbc:postgresql://db.example/shop --table orders_enriched

``python -m tidemart --list`` lists the jobs.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from tidemart import jobs


def available_jobs() -> dict[str, object]:
    return {
        name: fn
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if not name.startswith("_") and fn.__module__ == jobs.__name__
    }


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tidemart", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name, e.g. agg_monthly_orders")
    parser.add_argument("source_dir", nargs="?", help="folder holding the raw tables")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--target", help="folder for the tables that the job stores")
    parser.add_argument("--file", action="append", default=[], metavar="TABLE=NAME", help="file name of a table to import")
    parser.add_argument("--url", help="JDBC address of the database to load")
    parser.add_argument("--table", help="database or catalog table to write")
    parser.add_argument("--show", type=int, default=20, help="rows to print without --output")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)

    known = available_jobs()
    if args.list or not args.job:
        for name, fn in sorted(known.items()):
            summary = (inspect.getdoc(fn) or "").splitlines()
            print(f"{name:40s} {summary[0] if summary else ''}")
        return 0
    if args.job not in known or not args.source_dir:
        parser.error("give a known job and a source folder (see --list)")

    job = known[args.job]
    if bad := [f for f in args.file if "=" not in f]:
        parser.error(f"--file takes TABLE=NAME, not {bad[0]}")
    given = {
        "target_dir": ("--target", args.target),
        "file_names": ("--file", dict(f.split("=", 1) for f in args.file)),
        "url": ("--url", args.url),
        "table": ("--table", args.table),
    }
    takes = inspect.signature(job).parameters
    for name, (flag, value) in given.items():
        if value and name not in takes:
            parser.error(f"{args.job} takes no {flag}")
        if not value and name in takes and takes[name].default is inspect.Parameter.empty:
            parser.error(f"{args.job} needs {flag}")
    options = {name: value for name, (_, value) in given.items() if value}

    from tidemart.session import build_session

    spark = build_session(app_name=f"tidemart-{args.job}")
    result = job(spark, args.source_dir, **options)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    if args.job == "build_marts" and spark.table("marts.run_status").first()["status"] == "failed":
        return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
