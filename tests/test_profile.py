"""Profiling operators on small built tables with NULLs, repeats and padded values."""

from pyspark.sql import functions as F

from tablewash.functions import FOLDED
from tablewash.operators import profile


def test_distinct_values_keep_null_once(spark):
    df = spark.createDataFrame([("a", "x"), ("A", None), ("a", None), (None, "x")], "p string, q string")
    got = sorted(profile.distinct_values(df, ["p", "q"]).collect(), key=repr)
    assert sorted(map(tuple, got), key=repr) == sorted(
        [("p", "a"), ("p", "A"), ("p", None), ("q", "x"), ("q", None)], key=repr)


def test_distinct_pairs_are_ordered_with_nulls_first(spark):
    df = spark.createDataFrame([("b", "y"), (None, "z"), ("a", None), ("a", "x"), ("b", "y")],
                               "country string, location string")
    got = [tuple(r) for r in profile.distinct_pairs(df, "country", "location").collect()]
    assert got == [(None, "z"), ("a", None), ("a", "x"), ("b", "y")]


def test_value_range_over_nulls(spark):
    df = spark.createDataFrame([(None,), (None,)], "age int")
    assert tuple(profile.value_range(df, "age").first()) == (None, None, None)
    df = spark.createDataFrame([(99,), (0,), (None,)], "age int")
    assert tuple(profile.value_range(df, "age").first()) == (0, 99, 99)


def test_rows_matching_folds_but_counts_spaces(spark):
    df = spark.createDataFrame([("Acme",), ("ACMÉ",), ("Acme ",), (None,), ("Acme",)], "company string")
    lookup = spark.createDataFrame([("acme",), ("acme",)], "company string")
    got = sorted(r.company for r in profile.rows_matching(df, "company", lookup, "company", FOLDED).collect())
    assert got == ["ACMÉ", "Acme", "Acme"]


def test_spelling_variants_ignore_nulls_and_single_spellings(spark):
    df = spark.createDataFrame([("Acme",), ("ACME",), ("ACME",), ("Solo",), (None,), ("Acme ",)], "company string")
    got = sorted(tuple(r) for r in profile.spelling_variants(df, "company", FOLDED).collect())
    assert got == [("ACME", "ACME", 2), ("ACME", "Acme", 1)]


def test_find_donors_keeps_pair_multiplicity(spark):
    rows = [("a", None), ("a", None), ("A", "x"), ("a", "y"), (None, "z"), (None, None)]
    df = spark.createDataFrame(rows, "k string, v string")
    pairs = profile.find_donors(df, ["k"], lacks=F.col("v").isNull(), has=F.col("v").isNotNull(),
                                out={"k": ("a", "k"), "donor": ("b", "v")}, collation=FOLDED)
    got = sorted(tuple(r) for r in pairs.collect())
    # two lacking rows times two donors; NULL keys never pair
    assert got == [("a", "x"), ("a", "x"), ("a", "y"), ("a", "y")]


def test_missing_rows_by_type(spark):
    df = spark.createDataFrame([("", 0), (" ", None), ("x", 1)], "s string, n int")
    assert profile.missing_rows(df, "s").count() == 1
    assert profile.missing_rows(df, "n").count() == 1
    assert profile.missing_rows(df, "n", zero_is_missing=True).count() == 2


def test_row_count_audit(spark):
    a = spark.createDataFrame([(1,), (2,)], "x int")
    got = [tuple(r) for r in profile.row_count_audit({"raw": a, "kept": a.filter("x > 1")}).collect()]
    assert sorted(got) == [("kept", 1), ("raw", 2)]


def test_rows_matching_inline_and_join_agree(spark):
    df = spark.createDataFrame([("Acme",), ("ACMÉ",), ("Acme ",), (None,), ("Beta",)], "company string")
    lookup = spark.createDataFrame([("acme",), (None,), ("BETA",)], "company string")
    inline = profile.rows_matching(df, "company", lookup, "company", FOLDED)
    joined = profile.rows_matching(df, "company", lookup, "company", FOLDED, inline_limit=0)
    assert sorted(r.company for r in inline.collect()) == sorted(r.company for r in joined.collect()) \
        == ["ACMÉ", "Acme", "Beta"]


def test_distinct_values_by_prefix(spark):
    df = spark.createDataFrame([("Crypto",), ("crypto x",), ("Retail",), (None,)], "industry string")
    found = lambda **how: sorted(r.value for r in profile.distinct_values(df, ["industry"], **how).collect())
    assert found(prefix="Crypto") == ["Crypto"]
    assert found(prefix="Crypto", collation=FOLDED) == ["Crypto", "crypto x"]
