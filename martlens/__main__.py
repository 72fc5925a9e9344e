"""Command line: run the whole pipeline or one of its stages, or show the reporting views of a run.

    python -m martlens run <source_dir> <out_dir>                     # all four stages
    python -m martlens stage ingest <out_dir> --source <source_dir>   # raw files into the store
    python -m martlens stage clean <out_dir>                          # or anomaly, forecast
    python -m martlens views <out_dir>/results                        # KPI cards, charts, top categories

The Spark session comes from the environment (``spark-submit`` settings or
``spark-defaults.conf``); ``spark.checkpoint.dir`` should name a shared folder.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from martlens.plans import pipeline


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="martlens")
    commands = parser.add_subparsers(dest="command", required=True)
    run = commands.add_parser("run", help="ingest, build the fact table, flag anomalies, forecast")
    run.add_argument("source_dir", help="folder with <table>.parquet (or .csv) raw tables")
    run.add_argument("out_dir", help="folder for the table store, fact table and results")
    stage = commands.add_parser("stage", help="run one stage on what earlier ones stored")
    stage.add_argument("stage", choices=list(pipeline.STAGE_INPUTS))
    stage.add_argument("out_dir", help="folder of an earlier run")
    stage.add_argument("--source", dest="source_dir", help="folder of the raw tables (ingest only)")
    for command in (run, stage):
        command.add_argument("--format", default="parquet", choices=["parquet", "csv"])
        command.add_argument("--file", action="append", default=[], metavar="TABLE=NAME", help="file name of one raw table")
    views = commands.add_parser("views", help="print the reporting views of a run's results")
    views.add_argument("results_dir")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName("martlens").getOrCreate()
    files = dict(f.split("=", 1) for f in getattr(args, "file", ()))
    if args.command == "run":
        done = pipeline.run_pipeline(spark, args.source_dir, args.out_dir, fmt=args.format, manifest=files)
        done.report(spark).show(truncate=False)
    elif args.command == "stage":
        pipeline.run_stage(spark, args.stage, args.out_dir, args.source_dir, args.format, files).show(truncate=False)
    else:
        for name, view in pipeline.dashboard_views(spark, args.results_dir).items():
            print(f"== {name}")
            view.show(20, truncate=False)


if __name__ == "__main__":
    main()
