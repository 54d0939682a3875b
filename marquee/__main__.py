"""Run one job over a folder of tables and write its result.

    python -m marquee JOB BASE_DIR OUTPUT [--format parquet|csv|json] [--mode errorifexists|overwrite]
    python -m marquee load_files FILES_DIR TABLES_DIR
    python -m marquee merge_drop FILES_DIR RATINGS_DIR
    python -m marquee --list

``load_files`` turns the text files and exports of a drop into the tables that the jobs read.
``merge_drop`` takes a drop's rating files into the table of current ratings under RATINGS_DIR.

Typically launched with spark-submit, which supplies the master and settings;
the job's result is written by Spark, never collected to the driver.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from marquee import jobs
from marquee.plans.current_ratings import CurrentRatings
from marquee.sources.files import load_files, table_rows
from marquee.sources.raw_text import RATING_FILES, read_text_lines

COMMANDS = ("load_files", "merge_drop")


def job_names() -> list[str]:
    return sorted(n for n, f in inspect.getmembers(jobs, inspect.isfunction) if f.__module__ == jobs.__name__)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="marquee", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name, see --list")
    parser.add_argument("base_dir", nargs="?", help="folder holding <table>.parquet files")
    parser.add_argument("output", nargs="?", help="where to write the result")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--mode", default="errorifexists", choices=["errorifexists", "overwrite"])
    parser.add_argument("--list", action="store_true", help="print the job names and exit")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(job_names()))
        return 0
    if not (args.job and args.base_dir and args.output):
        parser.error("JOB, BASE_DIR and OUTPUT are required")
    if args.job not in COMMANDS and args.job not in job_names():
        parser.error(f"unknown job {args.job!r}; see --list")
    spark = SparkSession.builder.appName(f"marquee {args.job}").getOrCreate()
    if args.job == "load_files":
        table_rows(load_files(spark, args.base_dir, args.output)).show(truncate=False)
        return 0
    if args.job == "merge_drop":
        CurrentRatings(spark, args.output).merge_drop(read_text_lines(spark, [f"{args.base_dir}/{name}" for name in RATING_FILES]))
        return 0
    result = getattr(jobs, args.job)(spark, args.base_dir)
    writer = result.write.mode(args.mode)
    if args.format == "csv":
        writer = writer.option("header", "true")
    writer.format(args.format).save(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
