"""A full run: clean or prepare once, then write every report from the stored table."""

import tempfile

from tablewash.plans import layoff_reports, layoffs, retail, retail_reports
from tests.oracle import as_bag


def test_layoff_run_writes_reports_equal_to_lazy_ones(spark, sf001):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    src = layoffs.read_sources(spark, sf001)
    run = layoffs.run_clean_layoffs(spark, src, f"{folder}/clean")
    counts = {r.stage: r.row_count for r in run.row_counts.collect()}
    assert counts["raw"] >= counts["deduplicated"] >= counts["final"] == run.cleaned.count()
    paths = layoff_reports.write_layoff_reports(run.cleaned, f"{folder}/reports")
    lazy = layoffs.clean_layoffs(src)
    for name in ["layoffs_by_year", "companies_by_country", "industry_funding_rank"]:
        written = spark.read.parquet(paths[name]).collect()
        assert as_bag(written) == as_bag(layoff_reports.CLEAN_REPORTS[name](lazy).collect())


def test_retail_run_writes_every_report(spark, sf001):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    run = retail.run_prepare_retail(spark, retail.read_raw(spark, sf001), f"{folder}/prep")
    paths = retail_reports.write_retail_reports(run.prepared, f"{folder}/reports")
    assert set(paths) == set(retail_reports.PREPARED_REPORTS)
    written = spark.read.parquet(paths["age_gender_spend"]).collect()
    assert as_bag(written) == as_bag(retail_reports.age_gender_spend(run.prepared).collect())


def test_rows_without_industry_equal_the_full_cleaning(spark, sf001, odd_dir):
    for source in (sf001, odd_dir):
        src = layoffs.read_sources(spark, source)
        full = layoffs.clean_layoffs(src).drop("industry")
        short = layoffs.clean_layoffs_without_industry(src)
        assert short.columns == full.columns
        assert as_bag(short.collect()) == as_bag(full.collect())
