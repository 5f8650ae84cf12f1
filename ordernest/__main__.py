"""Command line.

    python -m ordernest load SOURCE_DIR OUTPUT [--format parquet] [--partition-by orderdate] [--source-format csv]
    python -m ordernest run delivery.late_share_by_supplier_region SOURCE_DIR OUTPUT

On a cluster, ship the package and submit this file:

    spark-submit --py-files ordernest.zip ordernest/__main__.py load SOURCE_DIR OUTPUT

``load`` builds the nested order table from the source tables under
``SOURCE_DIR`` and replaces the table at ``OUTPUT``. ``run`` runs one job,
named by its module under ``ordernest.plans`` (or ``ordernest.streaming``) and
its name, and writes the result to ``OUTPUT``. The master, resources and the
shared checkpoint folder (``spark.checkpoint.dir``) come from ``spark-submit``.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession

from ordernest.plans.nested import nested_orders
from ordernest.session import configure, input_bytes, size_shuffle_partitions
from ordernest.sinks import write_partitioned, write_table
from ordernest.sources.tables import load_star_schema


def resolve_job(name: str):
    """The ``(spark, source_dir)`` function of a job named ``module.job``."""
    module, _, job = name.rpartition(".")
    if not module:
        raise SystemExit(f"name the job as module.job, e.g. delivery.{name}")
    for package in ("ordernest.plans", "ordernest.streaming"):
        try:
            mod = importlib.import_module(f"{package}.{module}")
        except ModuleNotFoundError:
            continue
        fn = getattr(mod, f"{job}_job", None) or getattr(mod, job, None)
        if callable(fn):
            return fn
    raise SystemExit(f"no job called {name}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="ordernest")
    sub = parser.add_subparsers(dest="command", required=True)
    load = sub.add_parser("load", help="build and write the nested order table")
    load.add_argument("source_dir")
    load.add_argument("output")
    load.add_argument("--format", default="parquet")
    load.add_argument("--partition-by", nargs="*", default=None)
    load.add_argument("--source-format", default="parquet", choices=["parquet", "csv", "staged"])
    run = sub.add_parser("run", help="run one job and write its result")
    run.add_argument("job")
    run.add_argument("source_dir")
    run.add_argument("output")
    run.add_argument("--format", default="parquet")
    args = parser.parse_args(argv)

    spark = configure(SparkSession.builder.appName(f"ordernest-{args.command}").getOrCreate())
    size_shuffle_partitions(spark, input_bytes(spark, args.source_dir))
    if args.command == "load":
        nested = nested_orders(load_star_schema(spark, args.source_dir, args.source_format))
        if args.partition_by:
            write_partitioned(nested, args.output, args.partition_by, args.format)
        else:
            write_table(nested, path=args.output, fmt=args.format)
    else:
        write_table(resolve_job(args.job)(spark, args.source_dir), path=args.output, fmt=args.format)


if __name__ == "__main__":
    main()
