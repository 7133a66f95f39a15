"""Command line: run the era build or any job over a folder of tables.

    python -m eraflow build-all --tables DIR --out DIR [--suffix S] [--resume]
                                [--map-location PATH [--save-map]]
    python -m eraflow run JOB --tables DIR --out PATH [--format parquet|csv]
    python -m eraflow list

Run it with spark-submit (or plain python for a local session). On a cluster,
set spark.checkpoint.dir to shared storage.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from eraflow.functions.dates import DATE_FORMAT
from eraflow.plans import queries, studies
from eraflow.plans.files import build_eras_from_files
from eraflow.session import RECOMMENDED_CONF, ensure_checkpoint_dir


def _jobs() -> dict:
    return {
        name: fn
        for module in (queries, studies)
        for name, fn in vars(module).items()
        if inspect.isfunction(fn)
        and not name.startswith("_")
        and fn.__module__ == module.__name__
        and list(inspect.signature(fn).parameters)[:2] == ["spark", "tables_dir"]
    }


def _session() -> SparkSession:
    builder = SparkSession.builder.appName("eraflow")
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="eraflow", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    build = sub.add_parser("build-all", help="write condition, dose and both drug era tables as CSV")
    build.add_argument("--tables", required=True)
    build.add_argument("--out", required=True)
    build.add_argument("--suffix")
    build.add_argument("--resume", action="store_true")
    build.add_argument("--map-location")
    build.add_argument("--save-map", action="store_true")
    files = sub.add_parser("build-files", help="write the four era tables from delivered CSV and vocabulary files")
    for name in ("conditions", "exposures", "concept", "concept-ancestor", "out"):
        files.add_argument(f"--{name}", required=True)
    files.add_argument("--date-format", default=DATE_FORMAT)
    files.add_argument("--suffix")
    files.add_argument("--resume", action="store_true")
    run = sub.add_parser("run", help="run one job and write its result")
    run.add_argument("job")
    run.add_argument("--tables", required=True)
    run.add_argument("--out", required=True)
    run.add_argument("--format", choices=("parquet", "csv"), default="parquet")
    sub.add_parser("list", help="list the jobs")
    args = parser.parse_args(argv)

    jobs = _jobs()
    if args.command == "list":
        for name in sorted(jobs):
            doc = (jobs[name].__doc__ or "").strip().splitlines()
            print(f"{name}: {doc[0] if doc else ''}")
        return 0
    spark = _session()
    if args.command == "build-all":
        result = queries.build_all_eras(
            spark,
            args.tables,
            output_dir=args.out,
            suffix=args.suffix,
            map_location=args.map_location,
            save_map=args.save_map,
            resume=args.resume,
        )
        for row in result.collect():
            print(f"{row['table_name']}\t{row['row_count']}")
        return 0
    if args.command == "build-files":
        eras = build_eras_from_files(
            spark,
            args.conditions,
            args.exposures,
            args.concept,
            args.concept_ancestor,
            args.out,
            date_format=args.date_format,
            suffix=args.suffix,
            resume=args.resume,
        )
        for row in eras.groupBy("table_name").count().collect():
            print(f"{row['table_name']}\t{row['count']}")
        return 0
    if args.job not in jobs:
        parser.error(f"unknown job {args.job}; see 'python -m eraflow list'")
    df = jobs[args.job](spark, args.tables)
    writer = df.write.mode("errorifexists")
    if args.format == "csv":
        writer.option("header", "true").csv(args.out)
    else:
        writer.parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
