"""Run one named job over a folder of tables and store its result.

    python -m logflow traffic.api_traffic_batch /data/gateway /data/out/windows
    python -m logflow changelog.snapshot_as_of /data/shop /data/out/snapshot --format json

The job is ``<module>.<function>`` under ``logflow.plans``; the result is
written with ``--mode`` (default ``errorifexists``) in ``--format`` (default
``parquet``).  Session settings come from ``spark-submit`` or the environment.
"""

from __future__ import annotations

import argparse
import importlib


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m logflow", description=__doc__.split("\n")[0])
    parser.add_argument("job", help="module.function under logflow.plans, e.g. traffic.api_traffic_batch")
    parser.add_argument("tables", help="folder holding one <table>.parquet per input table")
    parser.add_argument("out", help="where to write the result")
    parser.add_argument("--format", default="parquet")
    parser.add_argument("--mode", default="errorifexists")
    args = parser.parse_args(argv)

    module_name, _, func_name = args.job.rpartition(".")
    if not module_name:
        parser.error("job must be module.function, e.g. traffic.api_traffic_batch")
    job = getattr(importlib.import_module(f"logflow.plans.{module_name}"), func_name)

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"logflow {args.job}").getOrCreate()
    job(spark, args.tables).write.mode(args.mode).format(args.format).save(args.out)


if __name__ == "__main__":
    main()
