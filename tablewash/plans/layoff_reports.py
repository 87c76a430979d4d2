"""Reports over the layoffs feed.

Most reports read the cleaned table (:func:`tablewash.plans.layoffs.clean_layoffs`);
the review queries read the raw feed.  Company, industry and country values
compare ignoring case and accents; each group is labelled by its
binary-smallest spelling.  Shares are whole percentages rounded half away
from zero.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewash.functions.dates import US_DATE, month_key, parse_date
from tablewash.functions.numeric import rounded_ratio
from tablewash.functions.text import FOLDED, fold
from tablewash.operators import analytics, clean, profile
from tablewash.plans import layoffs as job
from tablewash.plans.sqltext import fold as sql_fold, ratio, us_date
from tablewash.sources.schemas import LAYOFFS_COLUMNS
from tablewash.sources.tables import describe_columns, load_table

#: Raw text columns listed by the distinct-value review.
TEXT_COLUMNS = ["company", "location", "industry", "stage", "country"]


def _clean(spark: SparkSession, source_dir: str) -> DataFrame:
    return job.clean_layoffs(job.read_sources(spark, source_dir))


def _clean_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    # for reports that never read the industry (see clean_layoffs_without_industry)
    return job.clean_layoffs_without_industry(job.read_sources(spark, source_dir))


def _raw(spark: SparkSession, source_dir: str) -> DataFrame:
    return load_table(spark, source_dir, "layoffs")


# -- totals over time ------------------------------------------------------------

def layoffs_by_year(clean_df: DataFrame) -> DataFrame:
    """``the_year, total_layoffs`` per calendar year of a non-NULL date, ascending."""
    out = analytics.period_totals(clean_df, "date", "total_laid_off", "year",
                                  "the_year", "total_layoffs")
    return out.orderBy("the_year")


def entry_layoffs_by_year(raw: DataFrame) -> DataFrame:
    """Yearly totals straight from the raw feed: exact repeats once, dates parsed."""
    dated = clean.convert_date(job.exact_distinct(raw), "date", US_DATE)
    return layoffs_by_year(dated)


def layoffs_month_share(clean_df: DataFrame) -> DataFrame:
    """``the_month_year, total_layoffs, percentage`` of all dated layoffs; by share."""
    months = analytics.period_totals(clean_df, "date", "total_laid_off", "month",
                                     "the_month_year", "total_layoffs")
    shared = analytics.with_share(months, "total_layoffs", "percentage", scale=0)
    return shared.orderBy(F.col("percentage").desc_nulls_last(), "the_month_year")


def layoff_months(clean_df: DataFrame) -> DataFrame:
    """The ``yyyy-MM`` month of every cleaned row, NULLs and repeats kept."""
    return clean_df.select(month_key("date").alias("the_month_year"))


def layoffs_total(clean_df: DataFrame) -> DataFrame:
    """Grand total of people laid off, undated rows included."""
    return clean_df.agg(F.sum("total_laid_off").alias("total_layoffs"))


# -- companies and industries ------------------------------------------------------

def company_count(clean_df: DataFrame) -> DataFrame:
    """Distinct non-NULL companies, ignoring case and accents."""
    spellings = clean_df.select("company").distinct()
    return spellings.agg(F.count_distinct(fold("company")).alias("total_companies"))


def layoffs_industry_share(clean_df: DataFrame) -> DataFrame:
    """``industry, total_layoffs, percentage`` over rows with a head count."""
    counted = clean_df.filter(F.col("total_laid_off").isNotNull())
    grouped = analytics.labelled_aggregate(counted, ["industry"], folded=["industry"],
                                           collation=FOLDED, sums=["total_laid_off"], rows=None)
    grouped = grouped.withColumnRenamed("sum_total_laid_off", "total_layoffs")
    shared = analytics.with_share(grouped, "total_layoffs", "percentage", scale=0)
    return shared.orderBy(F.col("total_layoffs").desc_nulls_last(), F.col("industry").asc_nulls_first())


def _companies_by(clean_df: DataFrame, group: str) -> DataFrame:
    """Distinct companies per folded group and their share of all distinct companies.

    One ``rollup`` over the distinct stored (group, company) pairs yields the
    per-group counts and the grand total together, so the denominator needs
    no second pass over the table.
    """
    pairs = clean_df.select(group, "company").distinct()
    rolled = pairs.rollup(fold(group).alias("_g")).agg(
        F.min(group).alias(group),
        F.count_distinct(fold("company")).alias("num_of_companies"),
        F.grouping_id().alias("_level"))
    total = F.max(F.when(F.col("_level") == 1, F.col("num_of_companies"))).over(Window.partitionBy())
    shared = (rolled.withColumn("_total", total).filter(F.col("_level") == 0)
              .select(group, "num_of_companies",
                      rounded_ratio("num_of_companies", "_total", scale=0, factor=100)
                      .alias("percentage_of_companies")))
    return shared.orderBy(F.col("num_of_companies").desc(), F.col(group).asc_nulls_first())


def companies_by_country(clean_df: DataFrame) -> DataFrame:
    """``country, num_of_companies, percentage_of_companies``; shares may sum above 100."""
    return _companies_by(clean_df, "country")


def companies_by_industry(clean_df: DataFrame) -> DataFrame:
    """``industry, num_of_companies, percentage_of_companies``; shares may sum above 100."""
    return _companies_by(clean_df, "industry")


def industry_funding_rank(clean_df: DataFrame) -> DataFrame:
    """Funds per distinct company in each industry, rounded, dense-ranked descending."""
    per = analytics.distinct_per_group(clean_df, "industry", "company", collation=FOLDED,
                                       sums=["funds_raised_millions"], out="num_of_companies")
    per = per.withColumnRenamed("sum_funds_raised_millions", "total_funds")
    per = per.withColumn("avg_funds", rounded_ratio("total_funds", "num_of_companies",
                                                              scale=0))
    ranked = analytics.dense_rank_desc(per, "avg_funds", "avg_funds_rank")
    return ranked.select("industry", "num_of_companies", "total_funds", "avg_funds",
                         "avg_funds_rank").orderBy("avg_funds_rank", F.col("industry").asc_nulls_first())


def approx_company_count(clean_df: DataFrame) -> DataFrame:
    """HyperLogLog estimate of distinct companies (collation-aware hashing)."""
    return clean_df.agg(
        analytics.distinct_estimate(fold("company")).cast("bigint").alias("approx_companies"))


def approx_companies_by_country(clean_df: DataFrame) -> DataFrame:
    """Estimated distinct companies per country group, from mergeable sketches.

    Each stored country spelling gets a sketch of its folded companies (hash
    aggregate, partial on the map side, so the largest country is never one
    task's input); the sketches of one country group are then unioned.
    """
    per_spelling = clean_df.groupBy("country").agg(
        F.hll_sketch_agg(fold("company"), 14).alias("_sketch"))
    merged = per_spelling.groupBy(fold("country").alias("_g")).agg(
        F.min("country").alias("country"), F.hll_union_agg("_sketch").alias("_sketch"))
    return merged.select("country",
                         F.hll_sketch_estimate("_sketch").cast("bigint").alias("approx_companies"))


# -- reviews of the raw feed -------------------------------------------------------

def distinct_layoff_values(raw: DataFrame) -> DataFrame:
    """``column_name, value``: distinct stored values of the text columns."""
    return profile.distinct_values(raw, TEXT_COLUMNS)


def crypto_industry_rows(raw: DataFrame) -> DataFrame:
    """Raw rows whose industry starts with 'Crypto', ignoring case and accents."""
    return profile.inspect_rows(raw, "industry", prefix="Crypto", collation=FOLDED)


def override_company_rows(raw: DataFrame, overrides: DataFrame) -> DataFrame:
    """Raw rows of the companies in the manual override list."""
    return profile.rows_matching(raw, "company", overrides, "company", collation=FOLDED)


def missing_industry_rows(raw: DataFrame) -> DataFrame:
    """Raw rows whose industry is NULL or exactly ''."""
    return profile.missing_rows(raw, "industry")


def layoff_missing_counts(raw: DataFrame) -> DataFrame:
    """Missing values per column; '' and 0 count as missing."""
    return profile.missing_counts(raw, LAYOFFS_COLUMNS, zero_is_missing=True)


def layoff_missing_profile(before_drop: DataFrame) -> DataFrame:
    """NULL share of the profiled columns before unmeasured rows are dropped."""
    return profile.missing_profile(before_drop, job.PROFILED_COLUMNS)


def date_donor_pairs(standardized: DataFrame) -> DataFrame:
    """Each row without a valid date paired with every row that could lend one."""
    with_date = standardized.withColumn("_parsed", parse_date("date", US_DATE))
    return profile.find_donors(
        with_date, job.DATE_DONOR_KEYS,
        lacks=F.col("_parsed").isNull(), has=F.col("_parsed").isNotNull(),
        out={"company": ("a", "company"), "location": ("a", "location"),
             "donor_date": ("b", "_parsed")},
        collation=FOLDED,
    )


def industry_donor_pairs(standardized: DataFrame) -> DataFrame:
    """Each row without an industry paired with every same-company, same-location row with one."""
    return profile.find_donors(
        standardized, job.INDUSTRY_DONOR_KEYS,
        lacks=F.col("industry").isNull(), has=F.col("industry").isNotNull(),
        out={"company": ("a", "company"), "location": ("a", "location"),
             "donor_company": ("b", "company"), "donor_industry": ("b", "industry")},
        collation=FOLDED,
    )


def country_location_pairs(raw: DataFrame) -> DataFrame:
    """Distinct stored ``(country, location)`` pairs, ordered."""
    return profile.distinct_pairs(raw, "country", "location")


def company_name_variants(raw: DataFrame) -> DataFrame:
    """Companies spelled several ways that are one name ignoring case and accents."""
    out = profile.spelling_variants(raw, "company", FOLDED)
    return out.select(F.col("label").alias("company_label"), "spelling", "row_count")


# -- queries over a folder of feeds ---------------------------------------------------

def run_layoffs_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """``the_year, total_layoffs`` per calendar year of a non-NULL date, ascending, over the feeds
    in ``source_dir``.
    """
    return layoffs_by_year(_clean_rows(spark, source_dir))


def run_entry_layoffs_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly totals straight from the raw feed: exact repeats once, dates parsed, over the feeds
    in ``source_dir``.
    """
    return entry_layoffs_by_year(_raw(spark, source_dir))


def run_layoffs_month_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """``the_month_year, total_layoffs, percentage`` of all dated layoffs; by share, over the feeds
    in ``source_dir``.
    """
    return layoffs_month_share(_clean_rows(spark, source_dir))


def run_layoff_months(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ``yyyy-MM`` month of every cleaned row, NULLs and repeats kept, over the feeds in
    ``source_dir``.
    """
    return layoff_months(_clean_rows(spark, source_dir))


def run_layoffs_total(spark: SparkSession, source_dir: str) -> DataFrame:
    """Grand total of people laid off, undated rows included, over the feeds in ``source_dir``."""
    return layoffs_total(_clean_rows(spark, source_dir))


def run_company_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct non-NULL companies, ignoring case and accents, over the feeds in ``source_dir``."""
    return company_count(_clean_rows(spark, source_dir))


def run_layoffs_industry_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """``industry, total_layoffs, percentage`` over rows with a head count, over the feeds in
    ``source_dir``.
    """
    return layoffs_industry_share(_clean(spark, source_dir))


def run_companies_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """``country, num_of_companies, percentage_of_companies``; shares may sum above 100, over the
    feeds in ``source_dir``.
    """
    return companies_by_country(_clean_rows(spark, source_dir))


def run_companies_by_industry(spark: SparkSession, source_dir: str) -> DataFrame:
    """``industry, num_of_companies, percentage_of_companies``; shares may sum above 100, over the
    feeds in ``source_dir``.
    """
    return companies_by_industry(_clean(spark, source_dir))


def run_industry_funding_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    """Funds per distinct company in each industry, rounded, dense-ranked descending, over the
    feeds in ``source_dir``.
    """
    return industry_funding_rank(_clean(spark, source_dir))


def run_approx_company_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """HyperLogLog estimate of distinct companies (collation-aware hashing), over the feeds in
    ``source_dir``.
    """
    return approx_company_count(_clean_rows(spark, source_dir))


def run_approx_companies_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct companies per country group, from mergeable sketches, over the feeds in
    ``source_dir``.
    """
    return approx_companies_by_country(_clean_rows(spark, source_dir))


def run_describe_layoff_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Columns of the raw layoffs feed in ``source_dir`` with their types."""
    return describe_columns(_raw(spark, source_dir))


def run_distinct_layoff_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """``column_name, value``: distinct stored values of the text columns, over the feeds in
    ``source_dir``.
    """
    return distinct_layoff_values(_raw(spark, source_dir))


def run_crypto_industry_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw rows whose industry starts with 'Crypto', ignoring case and accents, over the feeds in
    ``source_dir``.
    """
    return crypto_industry_rows(_raw(spark, source_dir))


def run_override_company_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw rows of the companies in the manual override list, over the feeds in ``source_dir``."""
    src = job.read_sources(spark, source_dir)
    return override_company_rows(src.layoffs, src.overrides)


def run_missing_industry_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw rows whose industry is NULL or exactly '', over the feeds in ``source_dir``."""
    return missing_industry_rows(_raw(spark, source_dir))


def run_layoff_missing_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Missing values per column; '' and 0 count as missing, over the feeds in ``source_dir``."""
    return layoff_missing_counts(_raw(spark, source_dir))


def run_layoff_missing_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL share of the profiled columns before unmeasured rows are dropped, over the feeds in
    ``source_dir``.
    """
    # the profiled columns are not changed by imputation or overrides (steps 6-7),
    # so the profile of steps 1-5 is the profile of steps 1-7
    return layoff_missing_profile(job.staged_layoffs(job.read_sources(spark, source_dir)))


def run_date_donor_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each row without a valid date paired with every row that could lend one, over the feeds in
    ``source_dir``.
    """
    return date_donor_pairs(job.standardize_labels(_raw(spark, source_dir)))


def run_industry_donor_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each row without an industry paired with every same-company, same-location row with one,
    over the feeds in ``source_dir``.
    """
    return industry_donor_pairs(job.standardize_labels(_raw(spark, source_dir)))


def run_country_location_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct stored ``(country, location)`` pairs, ordered, over the feeds in ``source_dir``."""
    return country_location_pairs(_raw(spark, source_dir))


def run_company_name_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Companies spelled several ways that are one name ignoring case and accents, over the feeds
    in ``source_dir``.
    """
    return company_name_variants(_raw(spark, source_dir))


# -- DuckDB statements of the same results -----------------------------------------------

_CLEAN = f"WITH clean AS ({job.CLEAN_LAYOFFS_SQL})\n"

#: Yearly totals over dated cleaned rows.
LAYOFFS_BY_YEAR_SQL = _CLEAN + """
SELECT CAST(year(date) AS INTEGER) AS the_year, CAST(sum(total_laid_off) AS BIGINT) AS total_layoffs
FROM clean WHERE date IS NOT NULL GROUP BY 1 ORDER BY 1"""

#: Yearly totals from raw rows, exact repeats once.
ENTRY_LAYOFFS_BY_YEAR_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM layoffs), p AS (SELECT {us_date('date')} AS dt, total_laid_off FROM d)
SELECT CAST(year(dt) AS INTEGER) AS the_year, CAST(sum(total_laid_off) AS BIGINT) AS total_layoffs
FROM p WHERE dt IS NOT NULL GROUP BY 1 ORDER BY 1"""

#: Monthly totals and their share of all dated layoffs.
LAYOFFS_MONTH_SHARE_SQL = _CLEAN + f""", m AS (
  SELECT strftime(date, '%Y-%m') AS the_month_year, sum(total_laid_off) AS total_layoffs
  FROM clean WHERE date IS NOT NULL GROUP BY 1
), t AS (SELECT sum(total_laid_off) AS total FROM clean WHERE date IS NOT NULL)
SELECT the_month_year, CAST(total_layoffs AS BIGINT) AS total_layoffs,
       {ratio('total_layoffs', 'total', scale=0, factor=100)} AS percentage
FROM m, t ORDER BY percentage DESC NULLS LAST, the_month_year"""

#: Month key of every cleaned row.
LAYOFF_MONTHS_SQL = _CLEAN + "SELECT strftime(date, '%Y-%m') AS the_month_year FROM clean"

#: Distinct companies ignoring case and accents.
COMPANY_COUNT_SQL = _CLEAN + (
    f"SELECT CAST(count(DISTINCT {sql_fold('company')}) AS BIGINT) AS total_companies FROM clean")

#: Grand total of people laid off.
LAYOFFS_TOTAL_SQL = _CLEAN + "SELECT CAST(sum(total_laid_off) AS BIGINT) AS total_layoffs FROM clean"

#: Layoffs per industry group and share of the counted total.
LAYOFFS_INDUSTRY_SHARE_SQL = _CLEAN + f""", g AS (
  SELECT min(industry) AS industry, sum(total_laid_off) AS total_layoffs
  FROM clean WHERE total_laid_off IS NOT NULL GROUP BY {sql_fold('industry')}
), t AS (SELECT sum(total_laid_off) AS total FROM clean WHERE total_laid_off IS NOT NULL)
SELECT industry, CAST(total_layoffs AS BIGINT) AS total_layoffs,
       {ratio('total_layoffs', 'total', scale=0, factor=100)} AS percentage
FROM g, t ORDER BY total_layoffs DESC NULLS LAST, industry NULLS FIRST"""


def _companies_by_sql(group: str) -> str:
    return _CLEAN + f""", g AS (
  SELECT min({group}) AS {group}, count(DISTINCT {sql_fold('company')}) AS num_of_companies
  FROM clean GROUP BY {sql_fold(group)}
), t AS (SELECT count(DISTINCT {sql_fold('company')}) AS total FROM clean)
SELECT {group}, CAST(num_of_companies AS BIGINT) AS num_of_companies,
       {ratio('num_of_companies', 'total', scale=0, factor=100)} AS percentage_of_companies
FROM g, t ORDER BY num_of_companies DESC, {group} NULLS FIRST"""


#: Distinct companies per country group and share of all companies.
COMPANIES_BY_COUNTRY_SQL = _companies_by_sql("country")
#: Distinct companies per industry group and share of all companies.
COMPANIES_BY_INDUSTRY_SQL = _companies_by_sql("industry")

#: Funds per distinct company per industry group, dense-ranked.
INDUSTRY_FUNDING_RANK_SQL = _CLEAN + f""", g AS (
  SELECT min(industry) AS industry, count(DISTINCT {sql_fold('company')}) AS num_of_companies,
         sum(funds_raised_millions) AS total_funds
  FROM clean GROUP BY {sql_fold('industry')}
), a AS (
  SELECT *, {ratio('total_funds', 'num_of_companies', scale=0)} AS avg_funds FROM g
)
SELECT industry, CAST(num_of_companies AS BIGINT) AS num_of_companies,
       CAST(total_funds AS BIGINT) AS total_funds, avg_funds,
       CAST(dense_rank() OVER (ORDER BY avg_funds DESC NULLS LAST) AS INTEGER) AS avg_funds_rank
FROM a ORDER BY avg_funds_rank, industry NULLS FIRST"""

#: The raw schema as rows.
DESCRIBE_LAYOFF_COLUMNS_SQL = """
SELECT CAST(ordinal_position AS INTEGER) AS ordinal, column_name,
       CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' ELSE lower(data_type) END
         AS data_type,
       is_nullable = 'YES' AS nullable
FROM information_schema.columns WHERE table_name = 'layoffs' ORDER BY ordinal"""

#: Distinct stored values of the text columns.
DISTINCT_LAYOFF_VALUES_SQL = "\nUNION\n".join(
    f"SELECT '{c}' AS column_name, {c} AS value FROM layoffs" for c in TEXT_COLUMNS)

#: Raw rows with a crypto industry spelling.
CRYPTO_INDUSTRY_ROWS_SQL = "SELECT * FROM layoffs WHERE lower(strip_accents(industry)) LIKE 'crypto%'"

#: Raw rows of the overridden companies.
OVERRIDE_COMPANY_ROWS_SQL = f"""
SELECT * FROM layoffs l
WHERE EXISTS (SELECT 1 FROM industry_overrides o WHERE {sql_fold('l.company')} = {sql_fold('o.company')})"""

#: Raw rows with a missing industry.
MISSING_INDUSTRY_ROWS_SQL = "SELECT * FROM layoffs WHERE industry IS NULL OR industry = ''"

#: Missing values per raw column, '' and 0 counted.
LAYOFF_MISSING_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST(count(*) FILTER (WHERE {c} IS NULL OR "
    + (f"{c} = 0" if c in ("total_laid_off", "funds_raised_millions") else f"{c} = ''")
    + f") AS BIGINT) AS missing_count FROM layoffs"
    for c in LAYOFFS_COLUMNS)

#: NULL share of the profiled columns before the drop.
LAYOFF_MISSING_PROFILE_SQL = f"WITH b AS ({job.CLEAN_BEFORE_DROP_SQL})\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS missing_count, "
    f"{ratio(f'count(*) FILTER (WHERE {c} IS NULL)', 'count(*)', scale=4, factor=100)} AS missing_percentage, "
    f"{ratio(f'count(*) FILTER (WHERE {c} IS NULL)', 'count(*)', scale=4, factor=100)} > 70 AS exceeds_threshold "
    f"FROM b" for c in job.PROFILED_COLUMNS)

_STD = f"WITH s AS ({job.STANDARDIZE_LAYOFF_LABELS_SQL})\n"

#: Date donor pairs over standardized rows.
DATE_DONOR_PAIRS_SQL = _STD + f""", p AS (SELECT *, {us_date('date')} AS parsed FROM s)
SELECT a.company, a.location, b.parsed AS donor_date
FROM p a JOIN p b ON {sql_fold('a.company')} = {sql_fold('b.company')} AND {sql_fold('a.location')} = {sql_fold('b.location')}
  AND {sql_fold('a.industry')} = {sql_fold('b.industry')} AND a.total_laid_off = b.total_laid_off
  AND {sql_fold('a.stage')} = {sql_fold('b.stage')} AND {sql_fold('a.country')} = {sql_fold('b.country')}
  AND a.funds_raised_millions = b.funds_raised_millions
WHERE a.parsed IS NULL AND b.parsed IS NOT NULL"""

#: Industry donor pairs over standardized rows.
INDUSTRY_DONOR_PAIRS_SQL = _STD + f"""
SELECT a.company, a.location, b.company AS donor_company, b.industry AS donor_industry
FROM s a JOIN s b ON {sql_fold('a.company')} = {sql_fold('b.company')} AND {sql_fold('a.location')} = {sql_fold('b.location')}
WHERE a.industry IS NULL AND b.industry IS NOT NULL"""

#: Distinct (country, location) pairs.
COUNTRY_LOCATION_PAIRS_SQL = (
    "SELECT DISTINCT country, location FROM layoffs ORDER BY country NULLS FIRST, location NULLS FIRST")

#: Company spellings of one folded name.
COMPANY_NAME_VARIANTS_SQL = f"""
WITH s AS (SELECT company AS spelling, count(*) AS row_count FROM layoffs
           WHERE company IS NOT NULL GROUP BY 1),
g AS (SELECT spelling, row_count, min(spelling) OVER (PARTITION BY {sql_fold('spelling')}) AS company_label,
             count(*) OVER (PARTITION BY {sql_fold('spelling')}) AS variants FROM s)
SELECT company_label, spelling, CAST(row_count AS BIGINT) AS row_count FROM g WHERE variants > 1"""


# -- all reports over one cleaned table ------------------------------------------------

#: Reports over the cleaned table, by output folder name.
CLEAN_REPORTS = {
    "layoffs_by_year": layoffs_by_year,
    "layoffs_month_share": layoffs_month_share,
    "layoff_months": layoff_months,
    "company_count": company_count,
    "layoffs_total": layoffs_total,
    "layoffs_industry_share": layoffs_industry_share,
    "companies_by_country": companies_by_country,
    "companies_by_industry": companies_by_industry,
    "industry_funding_rank": industry_funding_rank,
    "approx_company_count": approx_company_count,
    "approx_companies_by_country": approx_companies_by_country,
}


def write_layoff_reports(cleaned: DataFrame, folder: str) -> dict[str, str]:
    """Write every cleaned-table report as Parquet under ``folder``; returns name -> path.

    ``cleaned`` should be a stored table (for instance the one
    :func:`tablewash.plans.layoffs.run_clean_layoffs` writes), so each report
    is a column-pruned scan of it rather than a re-run of the cleaning.
    """
    paths = {}
    for name, report in CLEAN_REPORTS.items():
        paths[name] = f"{folder}/{name}"
        report(cleaned).write.parquet(paths[name])
    return paths
