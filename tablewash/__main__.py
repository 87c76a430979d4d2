"""Command-line entry for scheduled runs, for example under ``spark-submit``.

    spark-submit --py-files tablewash.zip tablewash/__main__.py clean-layoffs \
        --source /data/feeds --out /shared/runs/2027-01-10
    python -m tablewash retail-reports --source /data/feeds --out /shared/runs/retail

The session comes from ``SparkSession.builder.getOrCreate()``, so cluster
settings (master, memory, ``spark.checkpoint.dir``) are those of the
submitting environment.  Each command writes only under ``--out``, which must
not exist yet, and prints the paths it wrote.
"""

from __future__ import annotations

import argparse
import json

from pyspark.sql import SparkSession

from tablewash.plans import layoff_reports, layoffs, retail, retail_reports


def _clean_layoffs(spark: SparkSession, source: str, out: str, full_key: bool) -> dict:
    run = layoffs.run_clean_layoffs(spark, layoffs.read_sources(spark, source), out, full_key)
    return {name: f"{run.folder}/{name}" for name in ("backup", "cleaned", "row_counts", "date_errors")}


def _layoff_reports(spark: SparkSession, source: str, out: str, full_key: bool) -> dict:
    run = layoffs.run_clean_layoffs(spark, layoffs.read_sources(spark, source), f"{out}/clean", full_key)
    return layoff_reports.write_layoff_reports(run.cleaned, f"{out}/reports")


def _prepare_retail(spark: SparkSession, source: str, out: str, full_key: bool) -> dict:
    run = retail.run_prepare_retail(spark, retail.read_raw(spark, source), out)
    return {name: f"{run.folder}/{name}" for name in ("copy", "prepared", "invalid_ages", "date_errors")}


def _retail_reports(spark: SparkSession, source: str, out: str, full_key: bool) -> dict:
    run = retail.run_prepare_retail(spark, retail.read_raw(spark, source), f"{out}/prepare")
    return retail_reports.write_retail_reports(run.prepared, f"{out}/reports")


COMMANDS = {
    "clean-layoffs": (_clean_layoffs, "clean the layoffs feed: backup, cleaned table, counts, date errors"),
    "layoff-reports": (_layoff_reports, "clean the layoffs feed, then write every report from it"),
    "prepare-retail": (_prepare_retail, "prepare the retail feed: copy, prepared table, checks"),
    "retail-reports": (_retail_reports, "prepare the retail feed, then write every report from it"),
}


def main(argv: list[str] | None = None) -> dict:
    parser = argparse.ArgumentParser(prog="tablewash", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    for name, (_, help_text) in COMMANDS.items():
        cmd = sub.add_parser(name, help=help_text)
        cmd.add_argument("--source", required=True, help="folder holding <table>.parquet feeds")
        cmd.add_argument("--out", required=True, help="new folder on shared storage for the outputs")
        cmd.add_argument("--full-key", action="store_true",
                         help="layoffs only: key duplicates on all nine columns, date included")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"tablewash {args.command}").getOrCreate()
    paths = COMMANDS[args.command][0](spark, args.source, args.out, args.full_key)
    print(json.dumps(paths, indent=2))
    return paths


if __name__ == "__main__":
    main()
