"""The command-line entry writes the job's tables under the given folder."""

import os
import tempfile

from tablewash.__main__ import main


def test_layoff_reports_command(spark, sf001):
    out = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "run")
    paths = main(["layoff-reports", "--source", sf001, "--out", out])
    assert set(paths) >= {"layoffs_by_year", "companies_by_country"}
    assert spark.read.parquet(paths["layoffs_by_year"]).count() > 0


def test_prepare_retail_command(spark, sf001):
    out = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "run")
    paths = main(["prepare-retail", "--source", sf001, "--out", out])
    prepared = spark.read.parquet(paths["prepared"])
    assert prepared.count() == spark.read.parquet(f"{sf001}/retail_transactions.parquet").count()
