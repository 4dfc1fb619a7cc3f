"""Command line: ``python -m tripline <job> --data DIR [--root DIR] [--out DIR] [--show N]``.

Runs one pipeline over the tables in ``--data``. Written tables go under
``--root`` (default: the session's ``spark.checkpoint.dir``). The job's result
is shown, or written as Parquet to ``--out``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from tripline.plans import (ingestion, monthly_merge, quality_reports, star_schema_run,
                            windowed_load)

JOBS = {
    "star-schema": lambda spark, data, root, a: star_schema_run.star_schema_run(spark, data, root),
    "star-schema-tests": lambda spark, data, root, a: quality_reports.star_schema_tests(
        spark, data, root),
    "windowed-load": lambda spark, data, root, a: windowed_load.windowed_load_run(
        spark, data, a.start, a.end, root=root),
    "monthly-merge": lambda spark, data, root, a: monthly_merge.monthly_merge_load(
        spark, data, a.service, a.month, root),
    "monthly-backfill": lambda spark, data, root, a: monthly_merge.monthly_merge_backfill(
        spark, data, root=root),
    "ingest": lambda spark, data, root, a: ingestion.monthly_range_ingest(
        spark, data, start=a.start[:7], end=a.end[:7], root=root),
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m tripline")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("--data", required=True, help="folder with one Parquet dataset per table")
    parser.add_argument("--root", help="folder for written tables")
    parser.add_argument("--out", help="write the job's result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is absent")
    parser.add_argument("--start", default=windowed_load.DEFAULT_START)
    parser.add_argument("--end", default=windowed_load.DEFAULT_END)
    parser.add_argument("--service", default="yellow")
    parser.add_argument("--month", default="2019-03")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"tripline-{args.job}").getOrCreate()
    result = JOBS[args.job](spark, args.data, args.root, args)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
