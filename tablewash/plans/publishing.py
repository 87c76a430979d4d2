"""Whole analyses: prepare a feed once, run every report on that table, and publish each as a table.

The prepared table and its reports replace those of an earlier run together, after all of them have
been written.  The result lists all reports in one long form, one row a report row and measure.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from tablewash.operators.profile import long_form
from tablewash.plans import layoff_reports, layoffs, retail, retail_reports
from tablewash.sources.tables import publish, run_folder

#: Published layoff reports, with their key columns.
LAYOFF_REPORTS = {
    "layoffs_by_year": ["the_year"],
    "layoffs_month_share": ["the_month_year"],
    "company_count": [],
    "layoffs_total": [],
    "layoffs_industry_share": ["industry"],
    "companies_by_country": ["country"],
    "companies_by_industry": ["industry"],
    "industry_funding_rank": ["industry"],
}
#: Published retail reports, with their key columns.
RETAIL_REPORTS = {
    "repeat_customers": ["customer_id"],
    "age_range": [],
    "gender_share": ["gender"],
    "category_gender_mix": ["product_category", "gender"],
    "category_gender_share": ["product_category", "gender"],
    "category_gender_spend": ["product_category", "gender"],
    "gender_spend": ["gender"],
    "age_group_share": ["age_group"],
    "age_group_spend": ["age_group"],
    "age_gender_spend": ["age_group", "gender"],
    "quantity_gender_share": ["quantity", "gender"],
    "quantity_age_share": ["quantity", "age_group"],
    "category_revenue_share": ["product_category"],
}


def _in_long_form(tables: Mapping[str, DataFrame], reports: Mapping[str, Sequence[str]], groups: Sequence[str], value_type: str) -> DataFrame:
    found = None
    for name, keys in reports.items():
        padded = [*keys, *[None] * (len(groups) - len(keys))]
        rows = long_form(tables[name], dict(zip(groups, padded, strict=True)), name, value_type)
        found = rows if found is None else found.union(rows)
    return found


def publish_layoff_reports(spark: SparkSession, source_dir: str, database: str = "tablewash_layoffs") -> DataFrame:
    """Clean the feeds in ``source_dir`` and publish the cleaned table and eight reports in ``database``.

    Returns ``report, group_value, measure, value``.
    """
    folder = run_folder(spark, "publish_layoff_reports")
    run = layoffs.run_clean_layoffs(spark, layoffs.read_sources(spark, source_dir), f"{folder}/clean")
    reports = {name: layoff_reports.CLEAN_REPORTS[name](run.cleaned) for name in LAYOFF_REPORTS}
    tables = publish(reports, database, f"{folder}/tables", {"clean_layoffs": f"{run.folder}/cleaned"})
    return _in_long_form(tables, LAYOFF_REPORTS, ["group_value"], "bigint")


def publish_retail_reports(spark: SparkSession, source_dir: str, database: str = "tablewash_retail") -> DataFrame:
    """Prepare the retail feed in ``source_dir`` and publish the prepared table and thirteen reports in ``database``.

    Returns ``report, group_1, group_2, measure, value``.
    """
    folder = run_folder(spark, "publish_retail_reports")
    run = retail.run_prepare_retail(spark, retail.read_raw(spark, source_dir), f"{folder}/prepare")
    reports = {name: retail_reports.PREPARED_REPORTS[name](run.prepared) for name in RETAIL_REPORTS}
    tables = publish(reports, database, f"{folder}/tables", {"prepare_retail": f"{run.folder}/prepared"})
    return _in_long_form(tables, RETAIL_REPORTS, ["group_1", "group_2"], "decimal(28,6)")
