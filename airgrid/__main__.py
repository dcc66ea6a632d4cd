"""Run one job from the command line and write its result as Parquet.

    python -m airgrid hourly_air_means hdfs:///sensors/tables hdfs:///sensors/out/hourly
    python -m airgrid --list

Jobs are the public functions of ``airgrid.plans`` modules that take
``(spark, data_dir)``; the result is written with ``mode("overwrite")`` to the
output folder given on the command line.
"""

from __future__ import annotations

import argparse
import importlib
import inspect

PLAN_MODULES = ["measurements", "reports", "warehouse", "geo", "feeds", "history", "records", "models", "files", "steps"]


def jobs() -> dict:
    found = {}
    for name in PLAN_MODULES:
        module = importlib.import_module(f"airgrid.plans.{name}")
        for attr, fn in vars(module).items():
            if attr.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            sig = inspect.signature(fn)
            if list(sig.parameters)[:2] == ["spark", "data_dir"] and sig.return_annotation in ("DataFrame",):
                found.setdefault(attr, fn)
    return found


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="airgrid", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("out_dir", nargs="?")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        for name in sorted(available):
            doc = (available[name].__doc__ or "").strip().splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return
    if not (args.data_dir and args.out_dir):
        parser.error("give a job, the input folder and the output folder")
    from pyspark.sql import SparkSession

    from airgrid.session import apply_recommended_conf

    spark = SparkSession.builder.appName(f"airgrid-{args.job}").getOrCreate()
    apply_recommended_conf(spark)
    available[args.job](spark, args.data_dir).write.mode("overwrite").parquet(args.out_dir)


if __name__ == "__main__":
    main()
