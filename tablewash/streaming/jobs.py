"""Structured Streaming jobs over arriving raw files.

Each job reads raw Parquet files with the declared schema, keeps its progress
in a checkpoint, and resumes after a stop without losing or repeating input:

* ``stream_prepare_retail`` is stateless and appends prepared rows through the
  file sink, which commits each micro-batch exactly once.
* The running reports keep their state on the stored (binary) key, since the
  state store needs binary-stable keys, and emit changed groups per batch
  (``update`` mode).  Each batch's changes are written under its batch id, so a
  replayed batch rewrites the same folder; the current result is the latest
  value per key.  Grouping that ignores case and accents, and shares of the
  total, are applied when the result is read, over the small per-key table.
* ``stream_clean_layoffs`` appends arriving rows to a staged copy of the feed,
  split into parts by company, and cleans again the parts that a batch
  touches.  A late row can displace a kept duplicate or donate an industry,
  but only to rows of its own company, so the other parts stay as they are.

No watermark is used: late rows, however old, must still count, so state is
kept for every key seen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablewash.functions.dates import US_DATE
from tablewash.functions.text import FOLDED, fold, trim_spaces
from tablewash.operators import analytics, clean
from tablewash.plans import layoffs, retail
from tablewash.sources.schemas import LAYOFFS_SCHEMA, RETAIL_SCHEMA
from tablewash.sources.tables import materialize, run_folder


#: Columns of the cleaned layoffs table.
CLEAN_SCHEMA = ("company string, location string, industry string, total_laid_off int, "
                "percentage_laid_off string, date date, stage string, country string, "
                "funds_raised_millions int")


def file_pattern(source_dir: str, name: str) -> str:
    """Glob matching exactly ``<name>.parquet``; the file source needs a folder or a glob."""
    return f"{source_dir.rstrip('/')}/{{{name}}}.parquet"


def read_files(spark: SparkSession, pattern: str, schema, max_files: int | None = None) -> DataFrame:
    """Stream of raw Parquet files under ``pattern`` with a declared schema."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(pattern)


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _versioned_writer(out: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")
    return write


def _start_output(spark: SparkSession, out: str, schema: StructType | str) -> None:
    """Give a stream's output folder an empty first version, so it can be read before any batch."""
    spark.createDataFrame([], schema).write.mode("ignore").parquet(f"{out}/batch_id=-1")


def run_updates(stream: DataFrame, out: str, checkpoint: str, available_now: bool = True):
    """Run an aggregating stream in ``update`` mode; each batch's changes go under its id."""
    _start_output(stream.sparkSession, out, stream.schema)
    writer = (stream.writeStream.outputMode("update").foreachBatch(_versioned_writer(out))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def latest_per_key(spark: SparkSession, out: str, keys: list[str], values: list[str],
                   schema: str) -> DataFrame:
    """Current value per key: the row of the highest batch id (a grouped ``max_by``).

    ``schema`` describes the change rows (keys, values and ``batch_id``).  A
    stream that has not run a batch yet has none; a folder that no stream
    writes to is an error.
    """
    changes = spark.read.schema(schema).parquet(out)
    return changes.groupBy(*keys).agg(*[F.max_by(v, "batch_id").alias(v) for v in values])


# -- prepared retail, appended exactly once -----------------------------------------

def prepare_retail_stream(spark: SparkSession, pattern: str, out: str, checkpoint: str,
                          max_files: int | None = None):
    """Start the preparation stream; rows go to the Parquet file sink at ``out``."""
    prepared = retail.prepare_retail(read_files(spark, pattern, RETAIL_SCHEMA, max_files))
    return (prepared.writeStream.format("parquet").option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start(out))


def run_stream_prepare_retail(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the retail feed in ``source_dir`` into a fresh run folder; the prepared rows."""
    folder = run_folder(spark, "stream_prepare_retail")
    _run(prepare_retail_stream(spark, file_pattern(source_dir, "retail_transactions"),
                               f"{folder}/prepared", f"{folder}/checkpoint"))
    return read_prepared(spark, f"{folder}/prepared")


def read_prepared(spark: SparkSession, out: str) -> DataFrame:
    """The prepared rows appended so far."""
    return spark.read.schema("transaction_id bigint, customer_id string, gender string, "
                             "age int, product_category string, quantity int, "
                             "price_per_unit decimal(12,2), total_amount decimal(12,2), "
                             "date date, age_group string").parquet(out)


# -- yearly layoff totals, exact repeats once ----------------------------------------

def layoffs_by_year_stream(spark: SparkSession, pattern: str, out: str, checkpoint: str,
                           max_files: int | None = None):
    """Distinct raw rows (state: every distinct row) feeding a per-year sum."""
    raw = read_files(spark, pattern, LAYOFFS_SCHEMA, max_files)
    dated = clean.convert_date(raw.dropDuplicates(), "date", US_DATE).filter(F.col("date").isNotNull())
    totals = dated.groupBy(F.year("date").alias("the_year")).agg(
        F.sum("total_laid_off").alias("total_layoffs"))
    return run_updates(totals, out, checkpoint)


def read_layoffs_by_year(spark: SparkSession, out: str) -> DataFrame:
    return latest_per_key(spark, out, ["the_year"], ["total_layoffs"],
                          "the_year int, total_layoffs bigint, batch_id int").orderBy("the_year")


def run_stream_layoffs_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the layoffs feed in ``source_dir``; the yearly totals once it is processed."""
    folder = run_folder(spark, "stream_layoffs_by_year")
    _run(layoffs_by_year_stream(spark, file_pattern(source_dir, "layoffs"),
                                f"{folder}/updates", f"{folder}/checkpoint"))
    return read_layoffs_by_year(spark, f"{folder}/updates")


# -- revenue per category -----------------------------------------------------------

def category_revenue_stream(spark: SparkSession, pattern: str, out: str, checkpoint: str,
                            max_files: int | None = None):
    """Revenue and row count per stored category spelling."""
    prepared = retail.prepare_retail(read_files(spark, pattern, RETAIL_SCHEMA, max_files))
    per = prepared.groupBy("product_category").agg(F.sum("total_amount").alias("total"),
                                                   F.count(F.lit(1)).alias("rows"))
    return run_updates(per, out, checkpoint)


def read_category_revenue(spark: SparkSession, out: str) -> DataFrame:
    """Fold spellings into category groups and add the share of all revenue."""
    current = latest_per_key(spark, out, ["product_category"], ["total", "rows"],
                             "product_category string, total decimal(22,2), rows bigint, batch_id int")
    grouped = analytics.labelled_aggregate(current, ["product_category"], folded=["product_category"],
                                           collation=FOLDED, sums=["total"], rows=None)
    grouped = grouped.withColumnRenamed("sum_total", "total")
    shared = analytics.with_share(grouped, "total", "percentage", scale=2, places=2)
    return shared.select("product_category", F.col("total").cast("decimal(22,2)").alias("total"),
                         "percentage")


def run_stream_category_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the retail feed in ``source_dir``; revenue and share per category group."""
    folder = run_folder(spark, "stream_category_revenue")
    _run(category_revenue_stream(spark, file_pattern(source_dir, "retail_transactions"),
                                 f"{folder}/updates", f"{folder}/checkpoint"))
    return read_category_revenue(spark, f"{folder}/updates")


# -- repeat customers ---------------------------------------------------------------

def repeat_customers_stream(spark: SparkSession, pattern: str, out: str, checkpoint: str,
                            max_files: int | None = None):
    """Row count per stored customer spelling."""
    raw = read_files(spark, pattern, RETAIL_SCHEMA, max_files)
    counts = raw.groupBy("customer_id").agg(F.count(F.lit(1)).alias("rows"))
    return run_updates(counts, out, checkpoint)


def read_repeat_customers(spark: SparkSession, out: str) -> DataFrame:
    current = latest_per_key(spark, out, ["customer_id"], ["rows"],
                             "customer_id string, rows bigint, batch_id int")
    grouped = analytics.labelled_aggregate(current, ["customer_id"], folded=["customer_id"],
                                           collation=FOLDED, sums=["rows"], rows=None)
    return grouped.select("customer_id", F.col("sum_rows").alias("num_of_transactions")).filter(
        F.col("num_of_transactions") > 1).orderBy(F.col("num_of_transactions").desc(),
                                                  F.col("customer_id").asc_nulls_first())


def run_stream_repeat_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the retail feed in ``source_dir``; customers with more than one transaction."""
    folder = run_folder(spark, "stream_repeat_customers")
    _run(repeat_customers_stream(spark, file_pattern(source_dir, "retail_transactions"),
                                 f"{folder}/updates", f"{folder}/checkpoint"))
    return read_repeat_customers(spark, f"{folder}/updates")


# -- the cleaning job, kept current ---------------------------------------------------

def clean_layoffs_stream(spark: SparkSession, pattern: str, folder: str, overrides: DataFrame,
                         fixes: DataFrame, max_files: int | None = None, parts: int = 64):
    """Stage arriving rows by part, then clean the touched parts again as version ``batch_id``.

    ``parts`` must stay the same over restarts from one checkpoint.
    """
    staged_path, cleaned_path, touched_path = f"{folder}/staged", f"{folder}/cleaned", f"{folder}/touched"
    _start_output(spark, cleaned_path, f"{CLEAN_SCHEMA}, part int")
    _start_output(spark, touched_path, "part int")

    def rebuild(batch: DataFrame, batch_id: int) -> None:
        # rows whose companies are equal but for case, accents and outer spaces share a part
        by_company = batch.repartition(parts, fold(trim_spaces("company")))
        by_company.withColumn("part", F.spark_partition_id()).write.mode("overwrite").partitionBy("part").parquet(f"{staged_path}/batch_id={batch_id}")
        staged = spark.read.schema(StructType([*LAYOFFS_SCHEMA.fields, *StructType.fromDDL("part int, batch_id int").fields])).parquet(staged_path)
        touched = [r["part"] for r in staged.filter(F.col("batch_id") == batch_id).select("part").distinct().collect()]  # at most ``parts``
        rows = staged.filter(F.col("part").isin(touched) & (F.col("batch_id") <= batch_id)).drop("batch_id")
        src = layoffs.LayoffSources(rows, overrides, fixes)
        cleaned = layoffs.finish_cleaning(materialize(layoffs.staged_layoffs(src)), src, also=["part"])
        cleaned.write.mode("overwrite").parquet(f"{cleaned_path}/batch_id={batch_id}")
        spark.createDataFrame([(part,) for part in touched], "part int").write.mode("overwrite").parquet(f"{touched_path}/batch_id={batch_id}")

    raw = read_files(spark, pattern, LAYOFFS_SCHEMA, max_files)
    return (raw.writeStream.foreachBatch(rebuild).option("checkpointLocation", f"{folder}/checkpoint")
            .trigger(availableNow=True).start())


def read_clean_layoffs(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned table: of each part, the version of the last batch that touched it."""
    versions = spark.read.schema(f"{CLEAN_SCHEMA}, part int, batch_id int").parquet(f"{folder}/cleaned")
    touched = spark.read.schema("part int, batch_id int").parquet(f"{folder}/touched")
    latest = touched.groupBy("part").agg(F.max("batch_id").alias("batch_id"))
    return versions.join(latest, ["part", "batch_id"]).drop("part", "batch_id")


def run_stream_clean_layoffs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the layoffs feed in ``source_dir`` through the cleaning job; the latest cleaned
    table.
    """
    folder = run_folder(spark, "stream_clean_layoffs")
    src = layoffs.read_sources(spark, source_dir)
    _run(clean_layoffs_stream(spark, file_pattern(source_dir, "layoffs"), folder,
                              src.overrides, src.location_fixes))
    return read_clean_layoffs(spark, folder)
