"""Analytics operators on small built tables: two-stage collated groups, periods, distinct counts."""

import datetime
from decimal import Decimal

from tablewash.functions import FOLDED
from tablewash.operators import analytics


def test_labelled_aggregate_folds_only_the_named_keys(spark):
    rows = [("Male", 1, Decimal("1.00")), ("male", 1, Decimal("2.00")), ("Male ", 1, None),
            (None, 2, Decimal("5.00")), ("MALE", 2, None)]
    df = spark.createDataFrame(rows, "g string, q int, amt decimal(12,2)")
    out = analytics.labelled_aggregate(df, ["g", "q"], folded=["g"], collation=FOLDED,
                                       sums=["amt"], counts=["amt"])
    got = sorted((tuple(r) for r in out.collect()), key=repr)
    assert got == sorted([("MALE", 1, 2, Decimal("3.00"), 2), ("Male ", 1, 1, None, 0),
                          (None, 2, 1, Decimal("5.00"), 1), ("MALE", 2, 1, None, 0)], key=repr)
    assert dict(out.dtypes)["sum_amt"] == "decimal(22,2)"


def test_period_totals_by_year_and_month(spark):
    d = datetime.date
    rows = [(d(2022, 3, 6), 10), (d(2022, 3, 31), None), (d(2023, 1, 1), 5), (None, 100)]
    df = spark.createDataFrame(rows, "day date, n int")
    years = {r.k: r.t for r in analytics.period_totals(df, "day", "n", "year", "k", "t").collect()}
    months = {r.k: r.t for r in analytics.period_totals(df, "day", "n", "month", "k", "t").collect()}
    assert years == {2022: 10, 2023: 5}
    assert months == {"2022-03": 10, "2023-01": 5}


def test_distinct_per_group_counts_folded_entities(spark):
    rows = [("X", "Acme", 1), ("x", "ACME", 2), ("X", None, 4), ("Y", "Beta", None), (None, "Acme", 8)]
    df = spark.createDataFrame(rows, "grp string, entity string, funds int")
    out = analytics.distinct_per_group(df, "grp", "entity", collation=FOLDED, sums=["funds"], out="n")
    got = sorted((tuple(r) for r in out.collect()), key=repr)
    assert got == sorted([("X", 1, 7), ("Y", 1, None), (None, 1, 8)], key=repr)


def test_repeat_entities(spark):
    df = spark.createDataFrame([("c1",), ("C1",), ("c2",), (None,), (None,)], "cust string")
    got = sorted((tuple(r) for r in analytics.repeat_entities(df, "cust", collation=FOLDED).collect()),
                 key=repr)
    assert got == sorted([("C1", 2), (None, 2)], key=repr)


def test_split_dense_rank_matches_the_window(spark):
    rows = [(f"g{i}", (i * 37) % 11 if i % 7 else None) for i in range(60)]
    df = spark.createDataFrame(rows, "g string, v int")
    window = {r.g: r.r for r in analytics.dense_rank_desc(df, "v", "r").collect()}
    split = {r.g: r.r for r in analytics.dense_rank_desc(df, "v", "r", split=True).collect()}
    assert split == window
    assert max(window.values()) == 12  # 11 distinct values, then NULL
