"""The layoffs cleaning job and its steps.

Raw layoff reports arrive with repeated rows, padded and mis-cased labels,
several spellings of one industry, dates as text and gaps in industry.  The
job turns them into the analysis table in a fixed order (each step sees the
result of the previous one):

1. remove duplicates: rows equal in all columns but ``date`` (or in all nine
   with ``full_key``), text compared ignoring case and accents, keeping the
   first row in binary order of all nine columns;
2. trim company and location;
3. unify the crypto industry label, blank industry to NULL, trim industry;
4. strip trailing dots from country, trim country and stage;
5. parse the month/day/year date text into a date;
6. fill a NULL industry from other reports of the same company and location;
7. apply the manual industry overrides;
8. drop reports with neither a head count nor a percentage;
9. replace known mis-encoded locations.

As one lazy plan this is a scan, one shuffle for deduplication, one
projection for steps 2-5, a donor aggregate joined to the few rows that lack
an industry, and a filter.  :func:`run_clean_layoffs` adds the writes a
production run needs: a verbatim backup, the cleaned table, row counts and
the list of unparsable dates.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from tablewash.functions.dates import US_DATE, is_unparsable, parse_date
from tablewash.functions.text import FOLDED
from tablewash.operators import clean, profile
from tablewash.plans.sqltext import fold as sql_fold, us_date
from tablewash.sources.schemas import LAYOFFS_COLUMNS, LAYOFFS_SCHEMA
from tablewash.sources.tables import (
    insert_typed,
    load_table,
    materialize,
    preview,
    run_folder,
    snapshot,
)

#: Duplicate key of the cleaning job: every column except the date.
DEDUP_KEYS = [c for c in LAYOFFS_COLUMNS if c != "date"]
#: Text columns trimmed by the job.
NAME_COLUMNS = ["company", "location"]
#: Prefix rule that unifies the crypto industry spellings.
INDUSTRY_PREFIX_RULES = {"Crypto": "Crypto Currency"}
#: Measures a report must carry at least one of.
MEASURES = ["total_laid_off", "percentage_laid_off"]
#: Columns profiled for missing values before unmeasured rows are dropped.
PROFILED_COLUMNS = ["total_laid_off", "percentage_laid_off", "stage", "date", "funds_raised_millions"]
#: Keys of the date donor search: all descriptive columns.
DATE_DONOR_KEYS = ["company", "location", "industry", "total_laid_off", "stage", "country",
                   "funds_raised_millions"]
#: Keys of industry imputation.
INDUSTRY_DONOR_KEYS = ["company", "location"]


@dataclass(frozen=True)
class LayoffSources:
    """The raw layoffs feed and its two curated lookups."""

    layoffs: DataFrame
    overrides: DataFrame
    location_fixes: DataFrame


def read_sources(spark: SparkSession, source_dir: str) -> LayoffSources:
    """Read ``layoffs``, ``industry_overrides`` and ``location_fixes`` from a folder."""
    return LayoffSources(
        load_table(spark, source_dir, "layoffs"),
        load_table(spark, source_dir, "industry_overrides"),
        load_table(spark, source_dir, "location_fixes"),
    )


# -- steps -------------------------------------------------------------------

def remove_duplicates(raw: DataFrame, full_key: bool = False) -> DataFrame:
    """Step 1: keep the first row of each duplicate group (see module doc)."""
    keys = LAYOFFS_COLUMNS if full_key else DEDUP_KEYS
    return clean.deduplicate(raw, keys, collation=FOLDED)


def exact_distinct(raw: DataFrame) -> DataFrame:
    """Rows identical in all nine columns, compared as stored, kept once."""
    return clean.deduplicate(raw)


def standardize_labels(df: DataFrame) -> DataFrame:
    """Steps 2-4: trims, the crypto label, blank industry, country dots, stage."""
    out = clean.trim_columns(df, NAME_COLUMNS)
    out = clean.canonicalize_prefix(out, "industry", INDUSTRY_PREFIX_RULES, collation=FOLDED)
    out = clean.blank_to_null(out, ["industry"])
    out = clean.trim_columns(out, ["industry"])
    out = clean.strip_trailing_chars(out, "country", ".")
    return clean.trim_columns(out, ["country", "stage"])


def parse_dates(df: DataFrame) -> DataFrame:
    """Step 5: month/day/four-digit-year text to a date, anything else NULL."""
    return clean.convert_date(df, "date", US_DATE)


def fill_industry(df: DataFrame, overrides: DataFrame) -> DataFrame:
    """Steps 6-7: industry from peer reports, then the manual overrides."""
    out = clean.impute_from_peers(df, "industry", INDUSTRY_DONOR_KEYS, collation=FOLDED)
    return clean.override_values(out, "industry", "company", overrides, "company", "industry",
                                 collation=FOLDED)


def drop_unmeasured(df: DataFrame) -> DataFrame:
    """Step 8: drop reports whose head count and percentage are both NULL."""
    return clean.drop_all_null(df, MEASURES)


def fix_locations(df: DataFrame, fixes: DataFrame, collation: str | None = None) -> DataFrame:
    """Step 9: replace mis-encoded location spellings.

    Matched as stored by default; the cleaning job matches under the same
    case- and accent-insensitive comparison as its other steps.
    """
    if collation is None:
        return clean.replace_values(df, "location", fixes, "bad_location", "good_location")
    return clean.override_values(df, "location", "location", fixes, "bad_location", "good_location",
                                 collation=collation)


def staged_layoffs(src: LayoffSources, full_key: bool = False) -> DataFrame:
    """Steps 1-5: deduplicated, standardized rows with the date parsed."""
    return parse_dates(standardize_labels(remove_duplicates(src.layoffs, full_key)))


def clean_before_drop(src: LayoffSources, full_key: bool = False,
                      materialized: bool = True) -> DataFrame:
    """Steps 1-7: the table the missing-value profile is taken on.

    Imputation reads the standardized rows three times (rows with an
    industry, rows without, donors), so by default they are materialized once
    after step 5 rather than deduplicated and shuffled three times.
    """
    out = staged_layoffs(src, full_key)
    if materialized:
        out = materialize(out)
    return fill_industry(out, src.overrides)


def clean_layoffs(src: LayoffSources, full_key: bool = False, materialized: bool = True) -> DataFrame:
    """The whole cleaning job (nine columns, raw order).

    With ``materialized`` the deduplicated, standardized rows are checkpointed
    once (see :func:`clean_before_drop`); otherwise the result is one lazy plan.
    """
    staged = staged_layoffs(src, full_key)
    return finish_cleaning(materialize(staged) if materialized else staged, src)


def clean_layoffs_without_industry(src: LayoffSources, full_key: bool = False) -> DataFrame:
    """The cleaned rows with every column except ``industry``.

    Imputation and overrides change only the industry, never which rows exist
    or any other value, so reports that do not read the industry skip them:
    one shuffle (deduplication) and no checkpoint.
    """
    out = fix_locations(drop_unmeasured(staged_layoffs(src, full_key)), src.location_fixes, FOLDED)
    return out.select(*[c for c in LAYOFFS_COLUMNS if c != "industry"])


def date_errors(raw: DataFrame) -> DataFrame:
    """Rows whose date text is present but is not a valid month/day/year date."""
    return raw.filter(is_unparsable("date", US_DATE))


def finish_cleaning(staged: DataFrame, src: LayoffSources, also: Sequence[str] = ()) -> DataFrame:
    """Steps 6-9 over deduplicated, standardized, dated rows (nine columns, raw order, then ``also``)."""
    out = drop_unmeasured(fill_industry(staged, src.overrides))
    return fix_locations(out, src.location_fixes, FOLDED).select(*LAYOFFS_COLUMNS, *also)


def row_counts(src: LayoffSources, full_key: bool = False) -> DataFrame:
    """``stage, row_count`` for raw, deduplicated and final.

    The deduplicated rows are checkpointed once and serve both the middle
    count and the rest of the cleaning.
    """
    staged = materialize(staged_layoffs(src, full_key))
    return profile.row_count_audit({
        "raw": src.layoffs,
        "deduplicated": staged,
        "final": finish_cleaning(staged, src),
    })


# -- production run ----------------------------------------------------------

@dataclass(frozen=True)
class CleaningRun:
    """Where one run wrote its tables, and the tables read back."""

    folder: str
    backup: DataFrame
    cleaned: DataFrame
    row_counts: DataFrame
    date_errors: DataFrame


def run_clean_layoffs(spark: SparkSession, src: LayoffSources, folder: str,
                      full_key: bool = False) -> CleaningRun:
    """Back up the raw feed, clean from the backup, and write cleaned table and reports.

    Everything is written under ``folder`` (a fresh folder on shared storage).
    Cleaning reads the written backup, so the lineage of the cleaned table
    starts at a stored table and an executor lost late in the run does not
    trigger a rescan of the source.  The deduplicated, standardized rows are
    checkpointed once and serve both the cleaning steps and the row count
    after deduplication.
    """
    src.layoffs.write.parquet(f"{folder}/backup")
    backup = spark.read.parquet(f"{folder}/backup")
    staged = materialize(parse_dates(standardize_labels(remove_duplicates(backup, full_key))))
    finish_cleaning(staged, src).write.parquet(f"{folder}/cleaned")
    cleaned = spark.read.parquet(f"{folder}/cleaned")
    counts = profile.row_count_audit({"raw": backup, "deduplicated": staged, "final": cleaned})
    counts.write.parquet(f"{folder}/row_counts")
    date_errors(backup).write.parquet(f"{folder}/date_errors")
    return CleaningRun(folder, backup, cleaned, spark.read.parquet(f"{folder}/row_counts"),
                       spark.read.parquet(f"{folder}/date_errors"))


# -- queries over a folder of feeds ---------------------------------------------

def clean_layoffs_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the cleaning job on the feeds in ``source_dir``; the cleaned table read back."""
    run = run_clean_layoffs(spark, read_sources(spark, source_dir),
                            run_folder(spark, "clean_layoffs"))
    return run.cleaned


def clean_layoffs_full_key_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The cleaning job keyed on all nine columns; the cleaned table read back."""
    run = run_clean_layoffs(spark, read_sources(spark, source_dir),
                            run_folder(spark, "clean_layoffs_full_key"), full_key=True)
    return run.cleaned


def snapshot_layoffs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Verbatim backup of raw layoffs in the working database, replacing an older copy."""
    raw = load_table(spark, source_dir, "layoffs")
    return snapshot(raw, "tablewash_work", "layoffs_staging",
                    f"{run_folder(spark, 'snapshot_layoffs')}/layoffs_staging")


def number_layoff_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every raw row with its number in its duplicate group, as a typed staging table."""
    raw = load_table(spark, source_dir, "layoffs")
    numbered = clean.number_duplicates(raw, DEDUP_KEYS, collation=FOLDED)
    schema = StructType([StructField("ID", IntegerType()), *LAYOFFS_SCHEMA.fields])
    return insert_typed(numbered, schema, "tablewash_work", "layoffs_staging2",
                        f"{run_folder(spark, 'number_layoff_duplicates')}/layoffs_staging2")


def layoff_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """The surplus rows of each duplicate group, the rows deduplication removes."""
    raw = load_table(spark, source_dir, "layoffs")
    return clean.find_duplicates(raw, DEDUP_KEYS, collation=FOLDED)


def deduplicate_layoffs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw layoffs with exact repeated rows kept once."""
    return exact_distinct(load_table(spark, source_dir, "layoffs"))


def standardize_layoff_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw layoffs with names trimmed and industry, country and stage labels standardized."""
    return standardize_labels(load_table(spark, source_dir, "layoffs"))


def impute_industry(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw layoffs with industry filled from peers, then the manual overrides applied."""
    src = read_sources(spark, source_dir)
    return fill_industry(src.layoffs, src.overrides).select(*LAYOFFS_COLUMNS)


def fix_location_encoding(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw layoffs with known mis-encoded locations replaced."""
    src = read_sources(spark, source_dir)
    return fix_locations(src.layoffs, src.location_fixes)


def drop_unmeasured_layoffs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw layoffs without the reports that have neither measure."""
    return drop_unmeasured(load_table(spark, source_dir, "layoffs"))


def layoff_date_errors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw reports whose date text is present but does not parse."""
    return date_errors(load_table(spark, source_dir, "layoffs"))


def date_parse_preview(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each raw date text beside the date it parses to."""
    raw = load_table(spark, source_dir, "layoffs")
    return profile.preview_change(raw, "date", parse_date("date", US_DATE))


def company_trim_preview(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each raw company name beside its trimmed form, ordered by both."""
    raw = load_table(spark, source_dir, "layoffs")
    return profile.preview_change(raw, "company", F.trim("company")).orderBy(
        F.col("company").asc_nulls_first(), F.col("cleaned").asc_nulls_first())


def layoff_row_count_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row counts of raw, deduplicated and final layoffs."""
    return row_counts(read_sources(spark, source_dir))


def layoffs_preview(spark: SparkSession, source_dir: str) -> DataFrame:
    """Any ten rows of raw layoffs."""
    return preview(load_table(spark, source_dir, "layoffs"), 10)


# -- DuckDB statements of the same results --------------------------------------

_COLS = ", ".join(LAYOFFS_COLUMNS)
_ORDER = ", ".join(f"{c} NULLS LAST" for c in LAYOFFS_COLUMNS)


def _partition(cols: list[str]) -> str:
    text = {"company", "location", "industry", "percentage_laid_off", "date", "stage", "country"}
    return ", ".join(sql_fold(c) if c in text else c for c in cols)


def _clean_ctes(keys: list[str]) -> str:
    """CTEs of steps 1-7; the last one, ``overridden``, is the table before the drop."""
    return f"""
WITH numbered AS (
  SELECT *, row_number() OVER (PARTITION BY {_partition(keys)} ORDER BY {_ORDER}) AS rn
  FROM layoffs
), dedup AS (
  SELECT {_COLS} FROM numbered WHERE rn = 1
), std AS (
  SELECT trim(company, ' ') AS company, trim(location, ' ') AS location,
         trim(CASE WHEN lower(strip_accents(industry)) LIKE 'crypto%' THEN 'Crypto Currency'
                   WHEN industry = '' THEN NULL ELSE industry END, ' ') AS industry,
         total_laid_off, percentage_laid_off, {us_date('date')} AS date,
         trim(stage, ' ') AS stage, trim(rtrim(country, '.'), ' ') AS country,
         funds_raised_millions
  FROM dedup
), donors AS (
  SELECT {sql_fold('company')} AS dc, {sql_fold('location')} AS dl, min(industry) AS donor
  FROM std WHERE industry IS NOT NULL AND company IS NOT NULL AND location IS NOT NULL
  GROUP BY 1, 2
), imputed AS (
  SELECT s.company, s.location, coalesce(s.industry, d.donor) AS industry,
         s.total_laid_off, s.percentage_laid_off, s.date, s.stage, s.country,
         s.funds_raised_millions
  FROM std s LEFT JOIN donors d ON {sql_fold('s.company')} = d.dc AND {sql_fold('s.location')} = d.dl
), ov AS (
  SELECT {sql_fold('company')} AS oc, arg_min(industry, company) AS oi
  FROM industry_overrides GROUP BY 1
), overridden AS (
  SELECT i.company, i.location, CASE WHEN o.oc IS NOT NULL THEN o.oi ELSE i.industry END AS industry,
         i.total_laid_off, i.percentage_laid_off, i.date, i.stage, i.country, i.funds_raised_millions
  FROM imputed i LEFT JOIN ov o ON {sql_fold('i.company')} = o.oc
)"""


def _clean_sql(keys: list[str]) -> str:
    return _clean_ctes(keys) + f""", measured AS (
  SELECT * FROM overridden WHERE total_laid_off IS NOT NULL OR percentage_laid_off IS NOT NULL
)
SELECT m.company, coalesce(f.good_location, m.location) AS location, m.industry, m.total_laid_off,
       m.percentage_laid_off, m.date, m.stage, m.country, m.funds_raised_millions
FROM measured m LEFT JOIN (SELECT {sql_fold('bad_location')} AS fb,
                                  arg_min(good_location, bad_location) AS good_location
                           FROM location_fixes GROUP BY 1) f ON {sql_fold('m.location')} = f.fb
"""


#: The cleaned layoffs table (duplicates keyed on every column but the date).
CLEAN_LAYOFFS_SQL = _clean_sql(DEDUP_KEYS)
#: The cleaned layoffs table with duplicates keyed on all nine columns.
CLEAN_LAYOFFS_FULL_KEY_SQL = _clean_sql(LAYOFFS_COLUMNS)
#: Steps 1-7 of the cleaning job, for the missing-value profile.
CLEAN_BEFORE_DROP_SQL = _clean_ctes(DEDUP_KEYS) + "\nSELECT * FROM overridden"

#: Raw layoffs copied verbatim.
SNAPSHOT_LAYOFFS_SQL = "SELECT * FROM layoffs"

_NUMBERED = f"""
SELECT CAST(row_number() OVER (PARTITION BY {_partition(DEDUP_KEYS)} ORDER BY {_ORDER}) AS INTEGER) AS ID,
       {_COLS}
FROM layoffs"""
#: Every raw row numbered within its duplicate group.
NUMBER_LAYOFF_DUPLICATES_SQL = _NUMBERED
#: Rows numbered above one within their duplicate group.
LAYOFF_DUPLICATES_SQL = f"SELECT * FROM ({_NUMBERED}) WHERE ID > 1"
#: Raw layoffs, exact repeats kept once.
DEDUPLICATE_LAYOFFS_SQL = "SELECT DISTINCT * FROM layoffs"

#: Raw layoffs with standardized labels.
STANDARDIZE_LAYOFF_LABELS_SQL = """
SELECT trim(company, ' ') AS company, trim(location, ' ') AS location,
       trim(CASE WHEN lower(strip_accents(industry)) LIKE 'crypto%' THEN 'Crypto Currency'
                 WHEN industry = '' THEN NULL ELSE industry END, ' ') AS industry,
       total_laid_off, percentage_laid_off, date, trim(stage, ' ') AS stage,
       trim(rtrim(country, '.'), ' ') AS country, funds_raised_millions
FROM layoffs"""

#: Raw layoffs with industry imputed from peers, then overridden.
IMPUTE_INDUSTRY_SQL = f"""
WITH donors AS (
  SELECT {sql_fold('company')} AS dc, {sql_fold('location')} AS dl, min(industry) AS donor
  FROM layoffs WHERE industry IS NOT NULL AND company IS NOT NULL AND location IS NOT NULL
  GROUP BY 1, 2
), ov AS (
  SELECT {sql_fold('company')} AS oc, arg_min(industry, company) AS oi FROM industry_overrides GROUP BY 1
)
SELECT l.company, l.location,
       CASE WHEN o.oc IS NOT NULL THEN o.oi ELSE coalesce(l.industry, d.donor) END AS industry,
       l.total_laid_off, l.percentage_laid_off, l.date, l.stage, l.country, l.funds_raised_millions
FROM layoffs l
LEFT JOIN donors d ON {sql_fold('l.company')} = d.dc AND {sql_fold('l.location')} = d.dl
LEFT JOIN ov o ON {sql_fold('l.company')} = o.oc"""

#: Raw layoffs with mis-encoded locations fixed.
FIX_LOCATION_ENCODING_SQL = """
SELECT l.company, coalesce(f.good_location, l.location) AS location, l.industry, l.total_laid_off,
       l.percentage_laid_off, l.date, l.stage, l.country, l.funds_raised_millions
FROM layoffs l LEFT JOIN location_fixes f ON l.location = f.bad_location"""

#: Raw layoffs that carry a head count or a percentage.
DROP_UNMEASURED_LAYOFFS_SQL = (
    "SELECT * FROM layoffs WHERE total_laid_off IS NOT NULL OR percentage_laid_off IS NOT NULL")

#: Raw rows whose present date text does not parse.
LAYOFF_DATE_ERRORS_SQL = f"SELECT * FROM layoffs WHERE date IS NOT NULL AND {us_date('date')} IS NULL"

#: Each date text beside its parsed date.
DATE_PARSE_PREVIEW_SQL = f"SELECT date, {us_date('date')} AS cleaned FROM layoffs"

#: Each company beside its trimmed form.
COMPANY_TRIM_PREVIEW_SQL = (
    "SELECT company, trim(company, ' ') AS cleaned FROM layoffs "
    "ORDER BY company NULLS FIRST, cleaned NULLS FIRST")

#: Row counts per stage of the cleaning job.
LAYOFF_ROW_COUNT_AUDIT_SQL = f"""
SELECT 'raw' AS stage, count(*) AS row_count FROM layoffs
UNION ALL
SELECT 'deduplicated', count(*) FROM (
  SELECT row_number() OVER (PARTITION BY {_partition(DEDUP_KEYS)} ORDER BY {_ORDER}) AS rn FROM layoffs
) WHERE rn = 1
UNION ALL
SELECT 'final', count(*) FROM ({CLEAN_LAYOFFS_SQL})"""
