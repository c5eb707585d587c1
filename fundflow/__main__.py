"""Command line: ``python -m fundflow <job> --data DIR [--out DIR]``.

``<job>`` is ``report-run`` for every report, ``csv-report-run`` for those that
start from CSV deliveries (``--data`` then holds a folder of CSV files for each
table, and the balance export's files in ``ledger_lines``), the name of one job in
``fundflow.jobs`` without its ``_job`` suffix (``daily_flow``, ...), or a
streaming job of ``fundflow.streaming.jobs`` (``daily_flow_stream``, ...).
Results are written under ``--out`` (default: a new folder under
``spark.checkpoint.dir``) and the first rows are shown.  A streaming job
processes the files available now; with ``--every "1 minute"`` it keeps
running until interrupted, publishing its running result under ``--out``.
"""

from __future__ import annotations

import argparse
import inspect

from fundflow import jobs
from fundflow.config import fresh_dir, local_session
from fundflow.streaming import jobs as streams
from fundflow.reports import csv_report_run, fund_report_run
from fundflow.sources import read_export_lines


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="fundflow")
    parser.add_argument("job")
    parser.add_argument("--data", required=True, help="folder holding the <table>.parquet inputs")
    parser.add_argument("--out", default=None, help="output folder for written reports")
    parser.add_argument("--master", default=None, help="local core count, e.g. 8; omit under spark-submit")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--every", default=None, help="streaming jobs: processing-time interval, e.g. '1 minute'")
    args = parser.parse_args(argv)

    if args.master:
        spark = local_session(cores=args.master)
    else:
        from pyspark.sql import SparkSession

        spark = SparkSession.builder.appName("fundflow").getOrCreate()
    if args.job == "report-run":
        result = fund_report_run(spark, args.data, args.out)
    elif args.job == "csv-report-run":
        result = csv_report_run(spark, args.data, read_export_lines(spark, f"{args.data}/ledger_lines"), args.out)
    elif args.job.endswith("_stream"):
        fn = getattr(streams, args.job, None)
        if fn is None:
            raise SystemExit(f"unknown streaming job {args.job}")
        out = args.out or fresh_dir(spark, args.job)
        result = fn(spark, args.data, out_dir=out, every=args.every)
        if args.every:
            print(f"{args.job} is running; its published table is under {out}")
            result.show(args.show, truncate=False)
            spark.streams.awaitAnyTermination()
    else:
        fn = getattr(jobs, args.job + "_job", None)
        if fn is None:
            raise SystemExit(f"unknown job {args.job}")
        kwargs = {"out_dir": args.out} if "out_dir" in inspect.signature(fn).parameters and args.out else {}
        result = fn(spark, args.data, **kwargs)
    result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
