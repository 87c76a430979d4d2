"""Working copies: a re-run replaces the old copy, never appends to it."""

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tablewash.plans import layoffs, retail
from tablewash.sources.tables import clone_table, run_folder, snapshot


def test_snapshot_replaces_older_copy(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/layoffs.parquet")
    first = layoffs.snapshot_layoffs(spark, sf001).count()
    second = layoffs.snapshot_layoffs(spark, sf001)
    assert first == second.count() == raw.count()
    assert spark.table("tablewash_work.layoffs_staging").count() == raw.count()
    assert second.schema == raw.schema


def test_clone_is_never_doubled(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/retail_transactions.parquet")
    retail.clone_retail(spark, sf001)
    again = retail.clone_retail(spark, sf001)
    assert again.count() == raw.count()
    assert [(f.name, f.dataType) for f in again.schema] == [(f.name, f.dataType) for f in raw.schema]


def test_clone_appends_to_an_empty_table(spark, monkeypatch):
    appended = []
    insert = DataFrameWriter.insertInto

    def watched(writer, name, *rest):
        appended.append(spark.table(name).count())
        insert(writer, name, *rest)

    monkeypatch.setattr(DataFrameWriter, "insertInto", watched)
    for _ in range(2):
        assert clone_table(spark.range(3), "tablewash_work", "cloned", run_folder(spark, "cloned")).count() == 3
    assert appended == [0, 0]
    assert [t.name for t in spark.catalog.listTables("tablewash_work") if t.name.startswith("cloned")] == ["cloned"]


@pytest.mark.parametrize("copy", [snapshot, clone_table])
def test_failed_write_leaves_the_older_table(spark, copy):
    good = spark.range(3)
    copy(good, "tablewash_work", "kept", run_folder(spark, "kept"))
    bad = good.select(F.when(F.col("id") > 1, F.raise_error(F.lit("stop")).cast("long")).otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception, match="stop"):
        copy(bad, "tablewash_work", "kept", run_folder(spark, "kept"))
    assert spark.table("tablewash_work.kept").count() == 3


def test_retail_export_headers(spark):
    columns = ["Transaction ID", "Date", "Customer ID", "Gender", "Age", "Product Category", "Quantity", "Price per Unit", "Total Amount"]
    raw = spark.createDataFrame([(1, "2023-4-7", "C1", "Male", 30, "Beauty", 2, 5, 10)], columns)
    out = retail.prepare_retail(raw)
    assert out.columns == retail.PREPARED_COLUMNS
    assert (out.first().transaction_id, str(out.first().date), out.first().age_group) == (1, "2023-04-07", "Adult")
