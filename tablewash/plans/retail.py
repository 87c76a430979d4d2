"""The retail preparation job.

Raw point-of-sale transactions become the working table: the text sale date
is parsed strictly (year-month-day, one- or two-digit month and day, a real
day) and moved last as ``date``, and an ordered age band is appended.  Rows
are never removed or merged here; repeated transactions stay as often as
they occur, so validations can report them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewash.functions.dates import ISO_DATE, is_unparsable, parse_date
from tablewash.operators import clean, edit
from tablewash.plans.sqltext import iso_date
from tablewash.sources.tables import clone_table, load_table, run_folder, store

#: Age bands, ends inclusive, in their declared order.
AGE_BANDS = [(18, 25, "Young Adult"), (26, 44, "Adult"), (45, 59, "Middle Age"), (60, None, "Senior")]
#: The ordered labels of the band column.
AGE_LABELS = [label for _, _, label in AGE_BANDS]
#: Columns of the prepared table, in order.
PREPARED_COLUMNS = ["transaction_id", "customer_id", "gender", "age", "product_category",
                    "quantity", "price_per_unit", "total_amount", "date", "age_group"]
#: Headers of the spreadsheet export, and the feed's names for them.
EXPORT_HEADERS = {"Transaction ID": "transaction_id", "Date": "sale_date", "Customer ID": "customer_id",
                  "Gender": "gender", "Age": "age", "Product Category": "product_category", "Quantity": "quantity",
                  "Price per Unit": "price_per_unit", "Total Amount": "total_amount"}


def with_feed_headers(raw: DataFrame) -> DataFrame:
    """Rename the spreadsheet export's headers where ``raw`` has them."""
    return edit.rename_columns(raw, {old: new for old, new in EXPORT_HEADERS.items() if old in raw.columns})


def prepare_retail(raw: DataFrame) -> DataFrame:
    """Raw transactions to the working table (one projection, no shuffle)."""
    out = clean.convert_date(with_feed_headers(raw), "sale_date", ISO_DATE, out="date")
    out = edit.drop_columns(out, "sale_date")
    out = clean.bucketize(out, "age", AGE_BANDS, "age_group", default=None)
    out = edit.as_enum(out, "age_group", AGE_LABELS, on_invalid="null")
    return out.select(*PREPARED_COLUMNS)


def invalid_ages(prepared: DataFrame) -> DataFrame:
    """``transaction_id, age`` of rows whose age has no band (NULL or under 18)."""
    return prepared.filter(F.col("age").isNull() | (F.col("age") < 18)).select("transaction_id", "age")


def date_errors(raw: DataFrame) -> DataFrame:
    """``transaction_id, date_text`` where the sale date is present but invalid."""
    return with_feed_headers(raw).filter(is_unparsable("sale_date", ISO_DATE)).select(
        "transaction_id", F.col("sale_date").alias("date_text"))


@dataclass(frozen=True)
class PreparationRun:
    """Where one run wrote its tables, and the tables read back."""

    folder: str
    copy: DataFrame
    prepared: DataFrame
    invalid_ages: DataFrame
    date_errors: DataFrame


def run_prepare_retail(spark: SparkSession, raw: DataFrame, folder: str) -> PreparationRun:
    """Copy the raw feed verbatim, prepare from the copy, write the table and its checks."""
    raw.write.parquet(f"{folder}/copy")
    copy = spark.read.parquet(f"{folder}/copy")
    prepare_retail(copy).write.parquet(f"{folder}/prepared")
    prepared = spark.read.parquet(f"{folder}/prepared")
    invalid_ages(prepared).write.parquet(f"{folder}/invalid_ages")
    date_errors(copy).write.parquet(f"{folder}/date_errors")
    return PreparationRun(folder, copy, prepared, spark.read.parquet(f"{folder}/invalid_ages"),
                          spark.read.parquet(f"{folder}/date_errors"))


@dataclass(frozen=True)
class ImportRun:
    """The accepted transactions of one export, and those set aside for their date text."""

    accepted: DataFrame
    quarantined: DataFrame


def import_export(export: DataFrame, folder: str) -> ImportRun:
    """Import a spreadsheet export: one row a transaction, dates converted, bad date text set aside.

    Every header of :data:`EXPORT_HEADERS` must be there.  Rows with one transaction id are copies,
    of which one is kept.  Transactions whose date text is no date go to ``folder``/quarantine as
    they came, under their own headers.  The others go to ``folder``/accepted, with ``date`` last in
    place of its text; a transaction without a date is accepted.  The conversion itself fails on bad
    text, so nothing can slip through as NULL.
    """
    edit.require_columns(export, list(EXPORT_HEADERS))
    once = store(export.select(*[F.col(f"`{c}`") for c in EXPORT_HEADERS]).dropDuplicates(["Transaction ID"]), "retail_import")
    bad = is_unparsable("Date", ISO_DATE)
    once.filter(bad).write.parquet(f"{folder}/quarantine")
    rest = with_feed_headers(once.filter(~bad))
    dated = clean.convert_date(rest, "sale_date", ISO_DATE, out="date", on_invalid="error")
    dated.select(*[c for c in PREPARED_COLUMNS if c != "age_group"]).write.parquet(f"{folder}/accepted")
    spark = export.sparkSession
    return ImportRun(spark.read.parquet(f"{folder}/accepted"), spark.read.parquet(f"{folder}/quarantine"))


def read_raw(spark: SparkSession, source_dir: str) -> DataFrame:
    return load_table(spark, source_dir, "retail_transactions")


def prepared_from(spark: SparkSession, source_dir: str) -> DataFrame:
    """The prepared table as a lazy plan over the raw feed in ``source_dir``."""
    return prepare_retail(read_raw(spark, source_dir))


def prepare_retail_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the preparation job on ``source_dir``; the prepared table read back."""
    run = run_prepare_retail(spark, read_raw(spark, source_dir), run_folder(spark, "prepare_retail"))
    return run.prepared


def clone_retail(spark: SparkSession, source_dir: str) -> DataFrame:
    """Empty table shaped like the raw feed, then every row appended; read back."""
    return clone_table(read_raw(spark, source_dir), "tablewash_work", "retail_clone",
                       f"{run_folder(spark, 'clone_retail')}/retail_clone")


def run_invalid_age_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transactions whose age has no band, over the feed in ``source_dir``."""
    return invalid_ages(prepared_from(spark, source_dir))


def run_retail_date_errors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw transactions whose present sale date does not parse, over the feed in ``source_dir``."""
    return date_errors(read_raw(spark, source_dir))


def run_retail_date_preview(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each raw sale date text beside the date it parses to, over the feed in ``source_dir``."""
    raw = read_raw(spark, source_dir)
    return raw.select(F.col("sale_date").alias("date_text"),
                      parse_date("sale_date", ISO_DATE).alias("cleaned_date"))


# -- DuckDB statements of the same results ------------------------------------------

#: Age band of an age.
BAND_SQL = ("CASE WHEN age BETWEEN 18 AND 25 THEN 'Young Adult' WHEN age BETWEEN 26 AND 44 THEN 'Adult' "
         "WHEN age BETWEEN 45 AND 59 THEN 'Middle Age' WHEN age >= 60 THEN 'Senior' END")

#: The prepared retail table.
PREPARE_RETAIL_SQL = f"""
SELECT transaction_id, customer_id, gender, age, product_category, quantity, price_per_unit,
       total_amount, {iso_date('sale_date')} AS date, {BAND_SQL} AS age_group
FROM retail_transactions"""

#: The accepted transactions of an export: one row each, without those whose date text is no date.
IMPORT_EXPORT_SQL = f"""
SELECT DISTINCT transaction_id, customer_id, gender, age, product_category, quantity, price_per_unit, total_amount,
       {iso_date('sale_date')} AS date
FROM retail_transactions WHERE sale_date IS NULL OR {iso_date('sale_date')} IS NOT NULL"""

#: The raw feed, copied.
CLONE_RETAIL_SQL = "SELECT * FROM retail_transactions"

#: Rows whose age has no band.
INVALID_AGE_ROWS_SQL = "SELECT transaction_id, age FROM retail_transactions WHERE age IS NULL OR age < 18"

#: Present but invalid sale dates.
RETAIL_DATE_ERRORS_SQL = (f"SELECT transaction_id, sale_date AS date_text FROM retail_transactions "
                          f"WHERE sale_date IS NOT NULL AND {iso_date('sale_date')} IS NULL")

#: Each sale date text beside its parsed date.
RETAIL_DATE_PREVIEW_SQL = (f"SELECT sale_date AS date_text, {iso_date('sale_date')} AS cleaned_date "
                           f"FROM retail_transactions")
