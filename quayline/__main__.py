"""Command line: run one job over a folder of raw tables.

    python -m quayline list
    python -m quayline run riskiest_ports /data/raw --show 8
    python -m quayline run clean_all_datasets /data/raw --workspace hdfs:///shared/quayline
    python -m quayline run corridor_summary /data/raw --out /data/reports/corridors

The session comes from ``SparkSession.builder.getOrCreate()``, so ``spark-submit``
settings (master, memory, ``spark.checkpoint.dir``) apply unchanged.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from quayline.plans import jobs


def job_names() -> list[str]:
    names = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if fn.__module__ != jobs.__name__ or name.startswith("_") or name == "output_root":
            continue
        names.append(name)
    return sorted(names)


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="quayline", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job", choices=job_names())
    run.add_argument("folder", help="folder holding <table>.parquet for each raw table")
    run.add_argument("--out", help="write the result here as Parquet (must not exist)")
    run.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    run.add_argument("--workspace", help="shared folder for stored outputs (else spark.checkpoint.dir)")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(job_names()))
        return 0

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"quayline {args.job}").getOrCreate()
    if args.workspace:
        spark.conf.set("quayline.workspace", args.workspace)
    result = getattr(jobs, args.job)(spark, args.folder)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
