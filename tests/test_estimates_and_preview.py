"""Sketch-based estimates stay within 5% of the exact counts; the preview is a true sample."""

import collections

from pyspark.sql import functions as F

from tablewash.functions import FOLDED, fold, month_key
from tablewash.plans import layoff_reports, layoffs, retail, retail_reports


def _close(estimate, exact):
    return abs(estimate - exact) <= 0.05 * exact


def test_company_estimates(spark, sf001):
    clean = layoffs.clean_layoffs(layoffs.read_sources(spark, sf001))
    exact = layoff_reports.company_count(clean).first().total_companies
    assert _close(layoff_reports.approx_company_count(clean).first().approx_companies, exact)
    per_country = {r.country: r.num_of_companies for r in layoff_reports.companies_by_country(clean).collect()}
    estimates = {r.country: r.approx_companies
                 for r in layoff_reports.approx_companies_by_country(clean).collect()}
    assert set(estimates) == set(per_country)
    assert all(_close(estimates[c], per_country[c]) for c in per_country)


def test_empty_company_estimate_is_zero(spark, sf001):
    clean = layoffs.clean_layoffs(layoffs.read_sources(spark, sf001)).limit(0)
    assert layoff_reports.approx_company_count(clean).first().approx_companies == 0


def test_monthly_customer_estimates(spark, sf001):
    prepared = retail.prepare_retail(spark.read.parquet(f"{sf001}/retail_transactions.parquet"))
    exact = {r.m: r.n for r in prepared.filter(F.col("date").isNotNull()).groupBy(
        month_key("date").alias("m")).agg(F.count_distinct(fold("customer_id", FOLDED)).alias("n")).collect()}
    estimates = {r.the_month_year: r.approx_customers
                 for r in retail_reports.approx_monthly_customers(prepared).collect()}
    assert set(estimates) == set(exact)
    assert all(_close(estimates[m], exact[m]) for m in exact)


def test_preview_is_ten_real_rows(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/layoffs.parquet")
    got = collections.Counter(tuple(r) for r in layoffs.layoffs_preview(spark, sf001).collect())
    have = collections.Counter(tuple(r) for r in raw.collect())
    assert sum(got.values()) == min(10, raw.count())
    assert not got - have
