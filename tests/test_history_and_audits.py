"""Reports on companies and customers over time, audits, imports and published tables, on small built feeds."""

import datetime
import tempfile
from decimal import Decimal

import pytest

from tablewash.operators.running import rows_below
from tablewash.plans import customers, layoff_audits, layoff_history, layoffs, name_matching, publishing, retail, retail_completion
from tablewash.sources import tables
from tablewash.sources.schemas import LAYOFFS_SCHEMA

DAY = datetime.date
CLEAN = "company string, location string, date date, total_laid_off int"
PREPARED = ("transaction_id bigint, customer_id string, gender string, age int, product_category string, quantity int, "
            "price_per_unit decimal(12,2), total_amount decimal(12,2), date date, age_group string")


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_name_families_ignore_case_and_accents(spark):
    names = [("Acmeo", "Oslo", "Food"), ("ACMÉO Foods", "OSLO", "food"), ("Acmeo Foods North", "Rome", "Food"), ("Acmeola", "Oslo", "Food"),
             ("acmeo", "Bern", None), ("Acmeo Bank", "Bern", "Bank"), (None, "Oslo", "Food"), ("", "Oslo", "Food"), ("Beta  Two", "Oslo", None), ("Beta", None, None)]
    found = name_matching.company_name_families(spark.createDataFrame(names, "company string, location string, industry string"))
    assert rows(found) == [("ACMÉO Foods", "Acmeo Foods North", False), ("Acmeo", "ACMÉO Foods", True), ("Acmeo", "Acmeo Bank", False),
                           ("Acmeo", "Acmeo Foods North", False), ("Beta", "Beta  Two", False)]


def test_value_changes_of_the_rows_that_cleaning_keeps(spark):
    raw = [(" Acme", "Oslo", None, 5, None, "3/6/2022", "Seed ", "Norway.", 1),
           ("Acme", "Oslo", "Retail", 7, None, "bad", "Seed", "Norway", 1),
           ("Beta", "DÃ¼sseldorf", "", None, "0.1", None, None, "Germany", None),
           ("Beta", "Bonn", "crypto", None, None, "1/1/2022", None, "Germany", None)]  # goes: no measure
    lookup = spark.createDataFrame([("Gamma", "Food")], "company string, industry string")
    fixes = spark.createDataFrame([("DÃ¼sseldorf", "Düsseldorf")], "bad_location string, good_location string")
    src = layoffs.LayoffSources(spark.createDataFrame(raw, LAYOFFS_SCHEMA), lookup, fixes)
    assert rows(layoff_audits.layoff_value_changes(src)) == [
        ("company", 0, 0, 1), ("location", 0, 0, 1), ("industry", 1, 1, 0), ("total_laid_off", 0, 0, 0), ("percentage_laid_off", 0, 0, 0),
        ("date", 0, 1, 0), ("stage", 0, 0, 1), ("country", 0, 0, 1), ("funds_raised_millions", 0, 0, 0)]


def test_rounds_with_missing_counts_and_reports_of_one_day(spark):
    reports = [("Acme", "Oslo", DAY(2022, 1, 1), None), ("ACME", "Rome", DAY(2022, 1, 31), 5), ("Acme", "Oslo", DAY(2022, 1, 31), 6),
               ("Acmé", None, DAY(2023, 1, 31), None), ("Beta", None, DAY(2022, 5, 5), 1), ("Beta", None, None, 9), (None, None, DAY(2022, 5, 5), 9)]
    found = layoff_history.layoff_rounds(spark.createDataFrame(reports, CLEAN))
    assert rows(found) == [("ACME", DAY(2022, 1, 1), 1, None, None, None), ("ACME", DAY(2022, 1, 31), 2, 30, 11, 11), ("ACME", DAY(2023, 1, 31), 3, 365, None, 11),
                           ("Beta", DAY(2022, 5, 5), 1, None, 1, 1)]


def test_yearly_leaders_keep_ties(spark):
    reports = [(name, None, DAY(2022, 1, 1), n) for name, n in zip("abcdefgh", [9, 9, 8, 7, 7, 6, 5, 4])] + [("A", None, DAY(2023, 1, 1), 1), ("b", None, DAY(2023, 1, 1), None)]
    found = layoff_history.top_companies_by_year(spark.createDataFrame(reports, CLEAN))
    assert [(r.the_year, r.company, r.layoff_rank) for r in found.collect()] == [
        (2022, "A", 1), (2022, "b", 1), (2022, "c", 2), (2022, "d", 3), (2022, "e", 3), (2022, "f", 4), (2022, "g", 5), (2023, "A", 1)]


def prepared(spark, purchases):
    full = [(k, customer, gender, age, None, quantity, Decimal("2.50"), amount, date, None) for k, (customer, date, gender, age, quantity, amount) in enumerate(purchases)]
    return spark.createDataFrame(full, PREPARED)


def test_retention_moves_a_customer_with_a_late_row(spark):
    jan, feb, mar = DAY(2022, 1, 31), DAY(2022, 2, 1), DAY(2022, 3, 15)
    purchases = [("c1", jan), ("C1", mar), ("c2", jan), ("c2", jan), ("c3", feb), ("c3", mar), (None, jan), ("c4", None)]
    rest = (None, None, None, None)
    found = customers.customer_retention(prepared(spark, [(*p, *rest) for p in purchases]))
    assert rows(found) == [("2022-01", 0, 2, Decimal("100.00")), ("2022-01", 2, 1, Decimal("50.00")), ("2022-02", 0, 1, Decimal("100.00")), ("2022-02", 1, 1, Decimal("100.00"))]
    found = customers.customer_retention(prepared(spark, [(*p, *rest) for p in [*purchases, ("C3", jan)]]))
    assert rows(found) == [("2022-01", 0, 3, Decimal("100.00")), ("2022-01", 1, 1, Decimal("33.33")), ("2022-01", 2, 2, Decimal("66.67"))]


def test_completion_takes_the_nearest_donor(spark):
    purchases = [("c1", DAY(2022, 1, 1), "Male", None, 1, None), ("C1", DAY(2022, 1, 5), None, 17, 2, None), ("c1", DAY(2022, 1, 9), "Female", None, None, None),
                 ("c1", DAY(2022, 1, 8), None, None, 3, Decimal("1.00")), (None, DAY(2022, 1, 1), None, 30, 1, None), ("c1", None, None, None, 10**9 + 1, None),
                 ("c1", DAY(2022, 1, 9), "Male", 44, 1, None), ("c2", DAY(2022, 1, 1), None, None, 1, None)]
    table = prepared(spark, purchases)
    done = retail_completion.complete_retail(table.union(table))
    found = {r.transaction_id: (r.gender, r.age, r.total_amount, r.age_group) for r in done.collect()}
    money = Decimal
    assert found == {0: ("Male", 17, money("2.50"), None), 1: ("Male", 17, money("5.00"), None), 2: ("Female", 44, None, "Adult"), 3: ("Female", 44, money("1.00"), "Adult"),
                     4: (None, 30, money("2.50"), "Adult"), 5: (None, None, money("2500000002.50"), None), 6: ("Male", 44, money("2.50"), "Adult"), 7: (None, None, money("2.50"), None)}
    assert sorted(rows(retail_completion.complete_retail(done)), key=str) == sorted(rows(done), key=str)


def test_import_sets_bad_dates_aside(spark):
    headers = list(retail.EXPORT_HEADERS)
    lines = [(1, "2023-4-7", "c", "Male", 20, "Toys", 1, 1.5, 1.5), (1, "2023-4-7", "c", "Male", 20, "Toys", 1, 1.5, 1.5), (2, "2023-02-30", None, None, None, None, None, None, None),
             (3, None, "c", None, None, None, None, None, None), (4, "", "c", None, None, None, None, None, None)]
    types = "bigint string string string int string int double double".split()
    export = spark.createDataFrame(lines, ", ".join(f"`{h}` {t}" for h, t in zip(headers, types, strict=True)))
    run = retail.import_export(export, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    assert {r.transaction_id: r.date for r in run.accepted.collect()} == {1: DAY(2023, 4, 7), 3: None}
    assert run.quarantined.columns == headers and sorted(rows(run.quarantined)) == [lines[2], lines[4]]
    with pytest.raises(ValueError, match="Price per Unit"):
        retail.import_export(export.drop("Price per Unit"), "/nonexistent/never-written")


def test_publishing_again_replaces_all_tables(spark, sf001, odd_dir):
    first = rows(publishing.publish_layoff_reports(spark, odd_dir, "published_twice"))
    again = rows(publishing.publish_layoff_reports(spark, sf001, "published_twice"))
    assert first != again == rows(publishing.publish_layoff_reports(spark, sf001, "published_twice"))
    names = {t.name for t in spark.catalog.listTables("published_twice")}
    assert names == {"clean_layoffs", *publishing.LAYOFF_REPORTS}
    years = {r.the_year: r.total_layoffs for r in spark.table("published_twice.layoffs_by_year").collect()}
    assert years == {int(group): value for report, group, _, value in again if report == "layoffs_by_year"}


def test_a_failed_write_leaves_the_published_tables(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    old = tables.publish({"a": spark.range(3), "b": spark.range(2)}, "published_once", f"{folder}/1")
    with pytest.raises(Exception, match="stop here"):
        tables.publish({"a": spark.range(9), "b": spark.range(1).selectExpr("raise_error('stop here') AS id")}, "published_once", f"{folder}/2")
    assert old["a"].count() == 3 and spark.table("published_once.b").count() == 2


def test_rows_below_equals_counting(spark):
    values = [None if k % 11 == 0 else k * k % 37 for k in range(300)]
    found = rows_below(spark.createDataFrame([(v,) for v in values], "v int"), "v", "n").collect()
    rank = [-1 if v is None else v for v in values]
    assert sorted((-1 if r.v is None else r.v, r.n) for r in found) == sorted((v, sum(w < v for w in rank)) for v in rank)
