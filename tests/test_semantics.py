"""Semantic rules of the profiles, enums, ranks and checks, on rows built here."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tablewash.operators import analytics, edit, profile
from tablewash.sources.tables import describe_columns, preview


def test_missing_counts_blank_and_zero(spark):
    df = spark.createDataFrame([("", 0), (" ", 5), (None, None), ("a", 1)], "s string, n int")
    plain = {r.column_name: r.missing_count for r in profile.missing_counts(df).collect()}
    strict = {r.column_name: r.missing_count
              for r in profile.missing_counts(df, zero_is_missing=True).collect()}
    assert plain == {"s": 2, "n": 1}
    assert strict == {"s": 2, "n": 2}


def test_missing_profile_threshold_is_strict(spark):
    rows = [(None, None)] * 7 + [(1, None)] * 3
    df = spark.createDataFrame(rows, "a int, b int")
    got = {r.column_name: (r.missing_count, r.missing_percentage, r.exceeds_threshold)
           for r in profile.missing_profile(df).collect()}
    assert got == {"a": (7, Decimal("70.0000"), False), "b": (10, Decimal("100.0000"), True)}


def test_enum_order_sorts_by_declared_position(spark):
    labels = ["Young Adult", "Adult", "Middle Age", "Senior"]
    df = spark.createDataFrame([("Senior",), ("Adult",), (None,), ("Young Adult",)], "g string")
    got = [r.g for r in df.orderBy(edit.enum_order("g", labels).asc_nulls_first()).collect()]
    assert got == [None, "Young Adult", "Adult", "Senior"]


def test_dense_rank_puts_null_last_without_gaps(spark):
    df = spark.createDataFrame([("a", 5), ("b", 5), ("c", 3), ("d", None)], "k string, v int")
    got = {r.k: r.r for r in analytics.dense_rank_desc(df, "v", "r").collect()}
    assert got == {"a": 1, "b": 1, "c": 2, "d": 3}


def test_check_product_tolerance_is_strict(spark):
    rows = [(1, 2, Decimal("1.10"), Decimal("2.20")), (2, 2, Decimal("1.10"), Decimal("2.21")),
            (3, 2, Decimal("1.10"), Decimal("2.22")), (4, -1, Decimal("5.00"), Decimal("5.00")),
            (5, None, Decimal("1.00"), Decimal("9.00"))]
    df = spark.createDataFrame(rows, "id long, q int, p decimal(12,2), t decimal(12,2)")
    out = profile.check_product(df, "id", "t", "q", "p")
    assert sorted(r.id for r in out.collect()) == [3, 4]
    assert dict(out.dtypes)["expected_total"] == "decimal(23,2)"


def test_update_from_keeps_row_count(spark):
    target = spark.createDataFrame([("a", None), ("a", "x"), ("b", None), (None, None)], "k string, v string")
    source = spark.createDataFrame([("a", "p"), ("a", "q"), (None, "z")], "k string, v string")
    out = edit.update_from(target, source, ["k"], {"v": "v"}, where=F.col("v").isNull())
    assert sorted(out.collect(), key=repr) == sorted(
        [("a", "p"), ("a", "x"), ("b", None), (None, None)], key=repr)


def test_shares_use_their_own_denominator(spark):
    counts = spark.createDataFrame([("F", 3), ("M", 1), (None, 4)], "g string, n long")
    shared = analytics.with_share(counts, "n", "pct", scale=2).filter(F.col("g").isNotNull())
    assert {r.g: r.pct for r in shared.collect()} == {"F": Decimal("37.50"), "M": Decimal("12.50")}


def test_preview_and_schema_listing(spark):
    df = spark.createDataFrame([(i, str(i)) for i in range(30)], "a int, b string")
    assert [r.a for r in preview(df, 3, order_by=["a"]).collect()] == [0, 1, 2]
    assert preview(df).count() == 10
    rows = [tuple(r) for r in describe_columns(df).collect()]
    assert rows == [(1, "a", "int", True), (2, "b", "string", True)]


def test_schema_edits(spark):
    df = spark.createDataFrame([("2023-04-07", 1)], "d string, n int")
    added = edit.add_column(df, "note", "string")
    assert added.dtypes[-1] == ("note", "string") and added.first().note is None
    retyped = edit.change_type(df, "n", "bigint")
    assert dict(retyped.dtypes)["n"] == "bigint"
    assert edit.move_last(df, "d").columns == ["n", "d"]
    renamed = edit.rename_columns(df, {"d": "sale date"})
    assert renamed.columns == ["sale date", "n"]
    with pytest.raises(ValueError):
        edit.add_column(df, "N", "int")


def test_insert_typed_checks_the_column_count(spark):
    from pyspark.sql.types import IntegerType, StructField, StructType

    from tablewash.sources.tables import insert_typed

    df = spark.createDataFrame([(1, 2)], "a int, b int")
    schema = StructType([StructField("only", IntegerType())])
    with pytest.raises(ValueError):
        insert_typed(df, schema, "tablewash_work", "bad_shape", "/nonexistent/never-written")
