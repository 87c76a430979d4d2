"""Checks of the layoffs cleaning: what it changed, and what is still wrong afterwards.

Text compares ignoring case and accents.  The checks change no data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewash.functions.text import FOLDED, starts_with
from tablewash.operators import analytics, clean, profile
from tablewash.plans import layoffs as job
from tablewash.plans.layoffs import CLEAN_LAYOFFS_SQL, DEDUP_KEYS, MEASURES, STANDARDIZE_LAYOFF_LABELS_SQL
from tablewash.plans.sqltext import fold as sql_fold, us_date
from tablewash.sources.schemas import LAYOFFS_COLUMNS
from tablewash.sources.tables import load_table, materialize, store


def layoff_value_changes(src: job.LayoffSources) -> DataFrame:
    """``column_name, filled, emptied, changed``: what cleaning did to the values of the rows it kept.

    Each row carries its raw values through all steps, from the first one on, which picks it.
    """
    picked = job.remove_duplicates(src.layoffs).withColumn("raw", F.struct(*LAYOFFS_COLUMNS))
    staged = materialize(job.parse_dates(job.standardize_labels(picked)))
    return profile.value_changes(job.finish_cleaning(staged, src, also=["raw"]), LAYOFFS_COLUMNS, "raw")


def location_country_conflicts(clean_df: DataFrame) -> DataFrame:
    """``location, country, row_count`` of the locations reported under more than one country."""
    placed = clean_df.filter(F.col("location").isNotNull() & F.col("country").isNotNull())
    keys = ["location", "country"]
    counts = analytics.labelled_aggregate(placed, keys, folded=keys, collation=FOLDED, rows="row_count")
    countries = F.count("*").over(Window.partitionBy("location"))
    return counts.withColumn("_countries", countries).filter("_countries > 1").drop("_countries").orderBy(
        "location", F.col("row_count").desc(), "country")


def audit_clean_layoffs(raw: DataFrame, clean_df: DataFrame) -> DataFrame:
    """``check_name, failures, passed`` of five checks; ``clean_df`` should be a stored table.

    Validity: raw dates that do not parse.  Uniqueness: surplus rows equal in all columns but the
    date.  Completeness: columns with more than 70% missing.  Unneeded rows: no measure at all.
    Consistency: locations with several countries.
    """
    stored = clean_df.groupBy(*DEDUP_KEYS).agg(F.count("*").alias("rows"))
    groups = stored.groupBy(*[k.alias(f"k{n}") for n, k in enumerate(clean.folded_keys(stored, DEDUP_KEYS, FOLDED))]).agg(F.sum("rows").alias("rows"))
    failures = {
        "validity": job.date_errors(raw).agg(F.count("*")),
        "uniqueness": groups.agg(F.coalesce(F.sum(F.col("rows") - 1), F.lit(0))),
        "completeness": profile.missing_profile(clean_df, LAYOFFS_COLUMNS).agg(F.count_if("exceeds_threshold")),
        "unneeded_rows": clean_df.agg(F.count_if(F.col(MEASURES[0]).isNull() & F.col(MEASURES[1]).isNull())),
        "consistency": location_country_conflicts(clean_df).agg(F.count_distinct("location")),
    }
    found = None
    for name, counted in failures.items():
        check = counted.toDF("failures").select(F.lit(name).alias("check_name"), F.col("failures").cast("long"), (F.col("failures") == 0).alias("passed"))
        found = check if found is None else found.union(check)
    return found


def crypto_label_check(raw: DataFrame) -> DataFrame:
    """``stage, industry, row_count``: the crypto labels before and after standardizing."""
    values = None
    for stage, table in (("raw", raw), ("standardized", job.standardize_labels(raw))):
        labels = table.filter(starts_with("industry", "Crypto")).groupBy("industry").agg(F.count("*").alias("row_count"))
        labels = labels.select(F.lit(stage).alias("stage"), "industry", "row_count")
        values = labels if values is None else values.union(labels)
    return values.orderBy("stage", "industry")


# -- queries over a folder of feeds ------------------------------------------------------

def run_layoff_value_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """What cleaning the feeds in ``source_dir`` did to each column."""
    return layoff_value_changes(job.read_sources(spark, source_dir))


def run_location_country_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Locations with several countries in the cleaned feeds of ``source_dir``."""
    return location_country_conflicts(job.clean_layoffs_without_industry(job.read_sources(spark, source_dir)))


def run_audit_clean_layoffs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean the feeds in ``source_dir``, store the result and check it."""
    src = job.read_sources(spark, source_dir)
    return audit_clean_layoffs(src.layoffs, store(job.clean_layoffs(src), "audit_clean_layoffs"))


def run_crypto_label_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """The crypto labels in the feed of ``source_dir``, before and after standardizing."""
    return crypto_label_check(load_table(spark, source_dir, "layoffs"))


# -- DuckDB statements of the same results ------------------------------------------

#: Locations with more than one country.
LOCATION_COUNTRY_CONFLICTS_SQL = f"""
WITH c AS (SELECT *, {sql_fold('location')} AS l, {sql_fold('country')} AS k FROM ({CLEAN_LAYOFFS_SQL})
           WHERE location IS NOT NULL AND country IS NOT NULL),
p AS (SELECT l, k, count(*) AS row_count FROM c GROUP BY 1, 2)
SELECT (SELECT min(location) FROM c WHERE c.l = p.l) AS location, (SELECT min(country) FROM c WHERE c.k = p.k) AS country, row_count
FROM p WHERE (SELECT count(*) FROM p o WHERE o.l = p.l) > 1 ORDER BY 1, 3 DESC, 2"""

_FOLDED = ", ".join(c if c in ("total_laid_off", "funds_raised_millions") else sql_fold(c) for c in DEDUP_KEYS)
_MISSING = " + ".join(f"CAST(count(*) - count({c}) > 0.7 * count(*) AS INTEGER)" for c in LAYOFFS_COLUMNS)

#: The five checks of the cleaned table.
AUDIT_CLEAN_LAYOFFS_SQL = f"""
WITH c AS (SELECT * FROM ({CLEAN_LAYOFFS_SQL})), f AS (
  SELECT 'validity' AS check_name, count(*) AS failures FROM layoffs WHERE date IS NOT NULL AND {us_date('date')} IS NULL
  UNION ALL SELECT 'uniqueness', coalesce(sum(n - 1), 0) FROM (SELECT count(*) AS n FROM c GROUP BY {_FOLDED})
  UNION ALL SELECT 'completeness', {_MISSING} FROM c
  UNION ALL SELECT 'unneeded_rows', count(*) FROM c WHERE total_laid_off IS NULL AND percentage_laid_off IS NULL
  UNION ALL SELECT 'consistency', count(*) FROM (SELECT 1 FROM c WHERE location IS NOT NULL AND country IS NOT NULL
    GROUP BY {sql_fold('location')} HAVING count(DISTINCT {sql_fold('country')}) > 1))
SELECT check_name, CAST(failures AS BIGINT) AS failures, failures = 0 AS passed FROM f"""

#: The crypto labels before and after standardizing.
CRYPTO_LABEL_CHECK_SQL = f"""
SELECT stage, industry, count(*) AS row_count
FROM (SELECT 'raw' AS stage, industry FROM layoffs UNION ALL SELECT 'standardized', industry FROM ({STANDARDIZE_LAYOFF_LABELS_SQL}))
WHERE starts_with({sql_fold('industry')}, 'crypto') GROUP BY 1, 2 ORDER BY 1, 2"""
