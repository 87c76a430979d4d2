from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tablewash.functions.text import FOLDED
from tablewash.operators import analytics, edit
from tablewash.plans import customers, retail, retail_completion, retail_reports


def test_spellings_of_a_category_share_one_label_and_total(spark):
    """Invented sales: one category in two spellings, each with another gender."""
    rows = [("Clothing", "Male", Decimal(10))] * 3 + [("clothing", "Female", Decimal(10))]
    sales = spark.createDataFrame(rows, "product_category string, gender string, total_amount decimal(12,2)")
    for report in (retail_reports.category_gender_mix, retail_reports.category_gender_share):
        found = report(sales).collect()
        assert {(r[0], r.gender, int(r[3])) for r in found} == {("Clothing", "Male", 75), ("Clothing", "Female", 25)}
    spend = retail_reports.category_gender_spend(sales).collect()
    assert [(r[0], int(r[3])) for r in spend] == [("Clothing", 50), ("Clothing", 50)]


def test_a_label_belongs_to_the_folded_key_alone(spark):
    rows = [(1, "Female"), (2, "female"), (2, "Male")]
    found = analytics.labelled_aggregate(spark.createDataFrame(rows, "n int, gender string"), ["n", "gender"], folded=["gender"], collation=FOLDED)
    assert {(r.n, r.gender) for r in found.collect()} == {(1, "Female"), (2, "Female"), (2, "Male")}


def test_rows_repeat_more_often_than_an_array_can_hold(spark):
    rows = spark.createDataFrame([("a", 2_500_000_000), ("b", 3)], "name string, n long")
    repeated = edit.repeat_rows(rows, F.col("n"), "copy")
    assert len(repeated.where("name = 'a'").limit(5).collect()) == 5
    few = edit.repeat_rows(rows.where("name = 'b'"), F.col("n"), "copy")
    assert sorted(r["copy"] for r in few.collect()) == [0, 1, 2]


PRINTABLE = [chr(k) for k in range(32, 127)]


@pytest.mark.parametrize("names", [PRINTABLE + [a + b for a in "aB -'" for b in PRINTABLE] + [None],
                                   ["Acmé 1", "ACME 1", "acme 1", "acme 1 ", "Øre", "ore", "日本", "", None]])
def test_folded_keys_are_equal_where_the_collation_says_so(spark, names):
    rows = spark.createDataFrame([(n,) for n in names], "name string")
    keyed = analytics.with_folded_key(rows, "name", "key")
    groups = keyed.groupBy(F.collate("name", "UNICODE_CI_AI").alias("n")).agg(F.count_distinct("key").alias("keys")).where("n IS NOT NULL")
    assert keyed.count() == len(names)
    assert {r["keys"] for r in groups.collect()} == {1}
    assert groups.count() == keyed.select("key").where("key IS NOT NULL").distinct().count()


@pytest.mark.parametrize("report", [customers.customer_retention, retail_completion.complete_retail])
def test_plain_customer_ids_are_not_sorted_under_the_collation(spark, capsys, report):
    raw = spark.createDataFrame([(1, "2023-01-02", "C1", None, 30, "Home", 1, None, None), (2, "2023-02-02", "c1", "Female", None, "Home", 1, None, None)],
                                "transaction_id long, sale_date string, customer_id string, gender string, age int, product_category string, "
                                "quantity int, price_per_unit decimal(12,2), total_amount decimal(12,2)")
    found = report(retail.prepare_retail(raw))
    assert found.count() == 2
    found.explain()
    plan = capsys.readouterr().out
    assert "Exchange" in plan and "UNICODE_CI_AI" not in plan
