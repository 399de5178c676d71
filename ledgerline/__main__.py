"""Command line: run one job over a folder of tables and store or show its result.

    python -m ledgerline retail.outlier_filtered_sales /data/tables --output /data/out/sales
    python -m ledgerline logs.log_report /data/tables --show 20

The job is named as ``<module>.<function>`` of ``ledgerline.plans`` or
``ledgerline.streaming``; every job takes the session and the tables folder.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession

PACKAGES = ("ledgerline.plans", "ledgerline.streaming")


def resolve(job: str):
    module_name, _, func_name = job.rpartition(".")
    if not module_name:
        raise SystemExit(f"name the job as <module>.<function>, got {job!r}")
    for package in PACKAGES:
        try:
            module = importlib.import_module(f"{package}.{module_name}")
        except ModuleNotFoundError:
            continue
        func = getattr(module, func_name, None)
        if callable(func):
            return func
    raise SystemExit(f"no job {job!r} in {', '.join(PACKAGES)}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m ledgerline", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="<module>.<function>, for example retail.outlier_filtered_sales")
    parser.add_argument("tables", help="folder holding <table>.parquet files")
    parser.add_argument("--output", help="write the result here as Parquet (the folder must not exist)")
    parser.add_argument("--show", type=int, default=0, help="print this many result rows")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"ledgerline {args.job}").getOrCreate()
    result = resolve(args.job)(spark, args.tables)
    if args.output:
        result.write.parquet(args.output)
    if args.show or not args.output:
        result.show(args.show or 20, truncate=False)


if __name__ == "__main__":
    main()
