"""Run one job from the command line and print its first rows.

    python -m giftledger <job> <tables_dir> [--rows N]

``<job>`` is any function of :mod:`giftledger.plans.jobs` taking (spark, tables_dir),
for example ``sales_kpis`` or ``rfm_segment_report``.  The session takes its settings,
including ``spark.checkpoint.dir``, from spark-submit or spark-defaults.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from giftledger.plans import jobs


def available_jobs() -> dict:
    return {
        name: fn
        for name, fn in vars(jobs).items()
        if inspect.isfunction(fn)
        and not name.startswith("_")
        and fn.__module__ == jobs.__name__
        and list(inspect.signature(fn).parameters) == ["spark", "tables_dir"]
    }


def main(argv: list[str] | None = None) -> None:
    known = available_jobs()
    parser = argparse.ArgumentParser(prog="giftledger", description="Run one retail analytics job.")
    parser.add_argument("job", choices=sorted(known))
    parser.add_argument("tables_dir", help="folder holding invoice_lines.parquet and the other raw tables")
    parser.add_argument("--rows", type=int, default=20, help="rows to print")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"giftledger-{args.job}").getOrCreate()
    known[args.job](spark, args.tables_dir).show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
