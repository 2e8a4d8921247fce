"""Run one job from the command line and write its result.

    python -m salescast rollups.weekly_rollup /data/retail --out /data/out/weekly --format parquet
    python -m salescast endtoend.run_forecast_end_to_end /data/retail --run-dir /shared/runs/2017-06

The job is named as ``<module>.<function>`` of ``salescast.plans``. The
session comes from ``spark-submit`` (or a local one when run directly).
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="salescast", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="<module>.<function> in salescast.plans, e.g. rollups.weekly_rollup")
    parser.add_argument("data_dir", help="folder holding daily_sales, calendar, sell_prices and sales_wide")
    parser.add_argument("--out", help="write the result here (a new folder)")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--run-dir", help="run folder of run_forecast_end_to_end, to resume a stopped run")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    args = parser.parse_args(argv)

    module_name, _, func_name = args.job.rpartition(".")
    job = getattr(importlib.import_module(f"salescast.plans.{module_name}"), func_name)
    spark = SparkSession.builder.appName(f"salescast {args.job}").getOrCreate()
    kwargs = {"run_dir": args.run_dir} if args.run_dir else {}
    result = job(spark, args.data_dir, **kwargs)
    if args.out:
        writer = result.write.mode("errorifexists").format(args.format)
        if args.format == "csv":
            writer = writer.option("header", "true")
        writer.save(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
