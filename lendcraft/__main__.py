"""Run one job over a folder of loan tables and write its result as Parquet.

    python -m lendcraft <job> <tables_root> <output_folder> [--out FOLDER] [--jdbc-url URL] [--show N]

The Spark session comes from ``spark-submit`` or the local defaults; streaming
jobs keep their checkpoints under ``--out``; without it every run begins in a fresh
folder under the one that ``spark.checkpoint.dir`` names.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from lendcraft.jobs import JOBS


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="lendcraft", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("tables_root")
    parser.add_argument("output")
    parser.add_argument("--out", help="folder where the job keeps its tables and stream checkpoints between runs")
    parser.add_argument("--jdbc-url", help="reporting database, for jobs that publish to one")
    parser.add_argument("--show", type=int, default=0, help="print this many result rows")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"lendcraft-{args.job}").getOrCreate()
    job, given = JOBS[args.job], {"out": args.out, "jdbc_url": args.jdbc_url}
    options = {name: value for name, value in given.items() if value}
    unknown = options.keys() - inspect.signature(job).parameters.keys()
    if unknown:
        parser.error(f"{args.job} takes no {', '.join(sorted(unknown))}")
    result = job(spark, args.tables_root, **options)
    result.write.mode("overwrite").parquet(args.output)
    if args.show:
        spark.read.parquet(args.output).show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
