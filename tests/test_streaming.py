"""Streams over files that arrive in several batches, with a stop and restart between."""

import os
import tempfile

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tablewash.plans import layoff_reports, layoffs, retail, retail_reports
from tablewash.sources.schemas import LAYOFFS_SCHEMA, RETAIL_SCHEMA
from tablewash.streaming import jobs
from tests.oracle import as_bag


def _split(df, landing, parts):
    """Write ``df`` as ``parts`` files that arrive one after another (late rows included)."""
    tagged = df.withColumn("_part", F.abs(F.xxhash64(*df.columns)) % parts)
    files = []
    for p in range(parts):
        path = os.path.join(landing, f"part{p}")
        tagged.filter(F.col("_part") == p).drop("_part").write.parquet(path)
        files.append(path)
    return files


def _arrive(files, inbox, upto):
    for path in files[:upto]:
        for name in os.listdir(path):
            target = os.path.join(inbox, f"{os.path.basename(path)}-{name}")
            if name.endswith(".parquet") and not os.path.exists(target):
                os.link(os.path.join(path, name), target)


def _folders():
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing, inbox = os.path.join(root, "landing"), os.path.join(root, "inbox")
    os.makedirs(inbox)
    return root, landing, inbox


def test_prepare_retail_stream_survives_restart(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/retail_transactions.parquet")
    root, landing, inbox = _folders()
    files = _split(raw, landing, 3)
    out, ck = os.path.join(root, "out"), os.path.join(root, "ck")
    _arrive(files, inbox, 1)
    jobs.prepare_retail_stream(spark, f"{inbox}/*.parquet", out, ck).awaitTermination()
    _arrive(files, inbox, 3)
    jobs.prepare_retail_stream(spark, f"{inbox}/*.parquet", out, ck).awaitTermination()
    jobs.prepare_retail_stream(spark, f"{inbox}/*.parquet", out, ck).awaitTermination()
    got = spark.read.parquet(out)
    assert got.columns == retail.PREPARED_COLUMNS
    assert as_bag(got.collect()) == as_bag(retail.prepare_retail(raw).collect())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_running_reports_survive_restart(spark, folder, sf001, odd_dir):
    source = sf001 if folder == "sf0.01" else odd_dir
    raw = spark.read.parquet(f"{source}/retail_transactions.parquet")
    lay = spark.read.parquet(f"{source}/layoffs.parquet")
    root, landing, inbox = _folders()
    _, lay_landing, lay_inbox = _folders()
    files = _split(raw, landing, 3)
    lay_files = _split(lay.unionByName(lay.limit(50)), lay_landing, 3)  # repeats across batches
    for upto in (1, 3):
        _arrive(files, inbox, upto)
        _arrive(lay_files, lay_inbox, upto)
        jobs.repeat_customers_stream(spark, f"{inbox}/*.parquet", f"{root}/rc", f"{root}/rc_ck").awaitTermination()
        jobs.category_revenue_stream(spark, f"{inbox}/*.parquet", f"{root}/cr", f"{root}/cr_ck").awaitTermination()
        jobs.layoffs_by_year_stream(spark, f"{lay_inbox}/*.parquet", f"{root}/ly", f"{root}/ly_ck").awaitTermination()
    prepared = retail.prepare_retail(raw)
    assert jobs.read_repeat_customers(spark, f"{root}/rc").collect() == \
        retail_reports.repeat_customers(prepared).collect()
    assert as_bag(jobs.read_category_revenue(spark, f"{root}/cr").collect()) == \
        as_bag(retail_reports.category_revenue_share(prepared).collect())
    assert jobs.read_layoffs_by_year(spark, f"{root}/ly").collect() == \
        layoff_reports.entry_layoffs_by_year(lay).collect()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_clean_layoffs_stream_matches_batch(spark, folder, sf001, odd_dir):
    src = layoffs.read_sources(spark, sf001 if folder == "sf0.01" else odd_dir)
    root, landing, inbox = _folders()
    files = _split(src.layoffs, landing, 3)
    _arrive(files, inbox, 2)
    jobs.clean_layoffs_stream(spark, f"{inbox}/*.parquet", root, src.overrides, src.location_fixes).awaitTermination()
    _arrive(files, inbox, 3)
    jobs.clean_layoffs_stream(spark, f"{inbox}/*.parquet", root, src.overrides, src.location_fixes).awaitTermination()
    got = jobs.read_clean_layoffs(spark, root)
    assert as_bag(got.collect()) == as_bag(layoffs.clean_layoffs(src).collect())


def test_cleaning_stream_rewrites_only_touched_parts(spark):
    """Invented reports: a late duplicate and a late donor change their own company only."""
    inbox, root = (tempfile.mkdtemp(prefix="run-", dir="/tmp") for _ in range(2))
    report = lambda company, industry, day: (company, "Oslo", industry, 5, None, day, "Seed", "Norway", 1)
    src = layoffs.LayoffSources(None, spark.createDataFrame([], "company string, industry string"), spark.createDataFrame([], "bad_location string, good_location string"))
    batches = [[report("Acme", None, "3/6/2022"), *[report(f"Company {k}", "Food", "1/1/2022") for k in range(30)]],
               [report("ACMÉ", None, "3/5/2022"), report(" acme ", "Retail", None)]]
    for n, rows in enumerate(batches):
        spark.createDataFrame(rows, LAYOFFS_SCHEMA).coalesce(1).write.mode("append").parquet(inbox)
        jobs.clean_layoffs_stream(spark, inbox, root, src.overrides, src.location_fixes).awaitTermination()
    everything = layoffs.LayoffSources(spark.createDataFrame(sum(batches, []), LAYOFFS_SCHEMA), src.overrides, src.location_fixes)
    got = jobs.read_clean_layoffs(spark, root).collect()
    assert as_bag(got) == as_bag(layoffs.clean_layoffs(everything).collect())
    assert {r.industry for r in got if r.company.lower().startswith("acm")} == {"Retail"}
    assert spark.read.parquet(f"{root}/touched/batch_id=1").count() == 1
    assert spark.read.parquet(f"{root}/cleaned/batch_id=1").count() < 10


def test_stream_schemas_are_declared():
    assert LAYOFFS_SCHEMA.fieldNames()[5] == "date"
    assert RETAIL_SCHEMA["price_per_unit"].dataType.simpleString() == "decimal(12,2)"


def test_streams_over_an_empty_landing_folder(spark):
    root, _, inbox = _folders()
    pattern = f"{inbox}/*.parquet"
    jobs.repeat_customers_stream(spark, pattern, f"{root}/rc", f"{root}/rc_ck").awaitTermination()
    jobs.layoffs_by_year_stream(spark, pattern, f"{root}/ly", f"{root}/ly_ck").awaitTermination()
    jobs.prepare_retail_stream(spark, pattern, f"{root}/pr", f"{root}/pr_ck").awaitTermination()
    assert jobs.read_repeat_customers(spark, f"{root}/rc").count() == 0
    assert jobs.read_layoffs_by_year(spark, f"{root}/ly").count() == 0
    assert jobs.read_prepared(spark, f"{root}/pr").count() == 0


def test_reading_a_folder_without_a_stream_is_an_error(spark):
    root, _, _ = _folders()
    for read in (jobs.read_repeat_customers, jobs.read_prepared, jobs.read_clean_layoffs):
        with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
            read(spark, f"{root}/mistyped").count()
