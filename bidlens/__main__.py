"""Run one job over a dataset folder and store its result.

    python -m bidlens reports.region_funnel_report /data/adlogs/2026-03-07 --out /data/reports/funnel

The job is named as ``<module>.<function>`` of ``bidlens.plans`` (for
example ``profiles.daily_user_profiles``).  The result is written as Parquet
(or JSON with ``--format json``); without ``--out`` the first rows are shown.
Run it with ``spark-submit`` on a cluster; the session's settings apply.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="bidlens", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="<module>.<function> in bidlens.plans, e.g. reports.region_funnel_report")
    parser.add_argument("folder", help="dataset folder holding <table>.parquet inputs")
    parser.add_argument("--out", help="output path (default: show the first rows)")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json"])
    parser.add_argument("--mode", default="errorifexists", choices=["errorifexists", "overwrite", "append"])
    args = parser.parse_args(argv)

    module_name, _, func_name = args.job.rpartition(".")
    job = getattr(importlib.import_module(f"bidlens.plans.{module_name}"), func_name)
    spark = SparkSession.builder.appName(f"bidlens {args.job}").getOrCreate()
    result = job(spark, args.folder)
    if args.out:
        result.write.mode(args.mode).format(args.format).save(args.out)
    else:
        result.show(20, truncate=False)


if __name__ == "__main__":
    main()
