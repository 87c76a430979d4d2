"""Layoffs over time and by company: rounds, yearly leaders and the running total.

Each report reads the cleaned layoffs table.  Companies compare ignoring case and accents and are
labelled by their binary-smallest spelling; sums are taken on the stored values first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewash.functions.text import FOLDED
from tablewash.operators import analytics
from tablewash.plans import layoffs as job
from tablewash.plans.layoffs import CLEAN_LAYOFFS_SQL
from tablewash.plans.sqltext import fold as sql_fold


def layoff_rounds(clean_df: DataFrame) -> DataFrame:
    """``company, date, round_number, days_since_previous, total_layoffs, layoffs_so_far``.

    All reports of a company on one day are one round.
    """
    dated = clean_df.filter(F.col("company").isNotNull() & F.col("date").isNotNull())
    days = analytics.labelled_aggregate(dated, ["company", "date"], folded=["company"], collation=FOLDED, sums=["total_laid_off"], rows=None)
    in_order = Window.partitionBy("company").orderBy("date")
    return days.select(
        "company", "date", F.row_number().over(in_order).alias("round_number"),
        F.datediff("date", F.lag("date").over(in_order)).alias("days_since_previous"), F.col("sum_total_laid_off").alias("total_layoffs"),
        F.sum("sum_total_laid_off").over(in_order).alias("layoffs_so_far"),
    ).orderBy("company", "round_number")


def top_companies_by_year(clean_df: DataFrame, most: int = 5) -> DataFrame:
    """``the_year, company, total_layoffs, layoff_rank`` of the ``most`` highest totals of each year, ties included."""
    counted = clean_df.filter(F.col("company").isNotNull() & F.col("date").isNotNull() & F.col("total_laid_off").isNotNull())
    years = analytics.labelled_aggregate(counted.withColumn("the_year", F.year("date")), ["the_year", "company"], folded=["company"], collation=FOLDED,
                                         sums=["total_laid_off"], rows=None).withColumnRenamed("sum_total_laid_off", "total_layoffs")
    # a filter right on the rank lets each task keep only its own leaders before the shuffle
    rank = F.dense_rank().over(Window.partitionBy("the_year").orderBy(F.col("total_layoffs").desc()))
    return years.withColumn("layoff_rank", rank).filter(F.col("layoff_rank") <= most).orderBy("the_year", "layoff_rank", "company")


def layoffs_rolling_total(clean_df: DataFrame) -> DataFrame:
    """``the_month_year, total_layoffs, rolling_total`` of every month with a report."""
    months = analytics.period_totals(clean_df, "date", "total_laid_off", "month", "the_month_year", "total_layoffs")
    so_far = F.sum("total_layoffs").over(Window.orderBy("the_month_year"))  # one row a month
    return months.withColumn("rolling_total", so_far).orderBy("the_month_year")


# -- queries over a folder of feeds ------------------------------------------------------

def _clean_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return job.clean_layoffs_without_industry(job.read_sources(spark, source_dir))


def run_layoff_rounds(spark: SparkSession, source_dir: str) -> DataFrame:
    """Successive rounds of each company in the feeds in ``source_dir``."""
    return layoff_rounds(_clean_rows(spark, source_dir))


def run_top_companies_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """The companies with the most people laid off in each year, from the feeds in ``source_dir``."""
    return top_companies_by_year(_clean_rows(spark, source_dir))


def run_layoffs_rolling_total(spark: SparkSession, source_dir: str) -> DataFrame:
    """Running total of layoffs by month, from the feeds in ``source_dir``."""
    return layoffs_rolling_total(_clean_rows(spark, source_dir))


# -- DuckDB statements of the same results ------------------------------------------

#: Successive rounds of each company.
LAYOFF_ROUNDS_SQL = f"""
WITH c AS (SELECT {sql_fold('company')} AS k, * FROM ({CLEAN_LAYOFFS_SQL}) WHERE company IS NOT NULL AND date IS NOT NULL),
d AS (SELECT k, date, sum(total_laid_off) AS total FROM c GROUP BY 1, 2), l AS (SELECT k, min(company) AS company FROM c GROUP BY 1)
SELECT company, date, CAST(row_number() OVER w AS INTEGER) AS round_number, CAST(date - lag(date) OVER w AS INTEGER) AS days_since_previous,
       CAST(total AS BIGINT) AS total_layoffs, CAST(sum(total) OVER w AS BIGINT) AS layoffs_so_far
FROM d JOIN l USING (k) WINDOW w AS (PARTITION BY k ORDER BY date) ORDER BY company, round_number"""

#: The five highest totals of each year.
TOP_COMPANIES_BY_YEAR_SQL = f"""
WITH c AS (SELECT {sql_fold('company')} AS k, * FROM ({CLEAN_LAYOFFS_SQL})
           WHERE company IS NOT NULL AND date IS NOT NULL AND total_laid_off IS NOT NULL),
y AS (SELECT CAST(year(date) AS INTEGER) AS the_year, k, CAST(sum(total_laid_off) AS BIGINT) AS total_layoffs FROM c GROUP BY 1, 2),
l AS (SELECT k, min(company) AS company FROM c GROUP BY 1)
SELECT the_year, company, total_layoffs, CAST(dense_rank() OVER (PARTITION BY the_year ORDER BY total_layoffs DESC) AS INTEGER) AS layoff_rank
FROM y JOIN l USING (k) QUALIFY layoff_rank <= 5 ORDER BY 1, 4, 2"""

#: Layoffs per month, and until then.
LAYOFFS_ROLLING_TOTAL_SQL = f"""
WITH m AS (SELECT strftime(date, '%Y-%m') AS the_month_year, sum(total_laid_off) AS total FROM ({CLEAN_LAYOFFS_SQL}) WHERE date IS NOT NULL GROUP BY 1)
SELECT the_month_year, CAST(total AS BIGINT) AS total_layoffs, CAST(sum(total) OVER (ORDER BY the_month_year) AS BIGINT) AS rolling_total
FROM m ORDER BY 1"""
