"""Cleaning operators on small tables built here, including odd rows."""

import pytest
from pyspark.sql import functions as F

from tablewash.functions import FOLDED
from tablewash.functions.dates import US_DATE
from tablewash.operators import clean, edit

SCHEMA = "company string, location string, industry string, n int, date string"


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_deduplicate_merges_case_and_date_but_not_spaces(spark):
    df = spark.createDataFrame([
        ("Acme", "Oslo", "Retail", 1, "3/6/2022"),
        ("ACME", "Oslo", "Retail", 1, "1/1/2021"),   # differs in case and date only
        ("Acme ", "Oslo", "Retail", 1, "3/6/2022"),  # trailing space: another company
        (None, "Oslo", None, 1, None),
        (None, "Oslo", None, 1, None),               # NULL keys are equal
    ], SCHEMA)
    keys = ["company", "location", "industry", "n"]
    out = clean.deduplicate(df, keys, collation=FOLDED)
    # the survivor is the first row in binary order: 'ACME' < 'Acme'
    assert _rows(out) == _rows(spark.createDataFrame([
        ("ACME", "Oslo", "Retail", 1, "1/1/2021"),
        ("Acme ", "Oslo", "Retail", 1, "3/6/2022"),
        (None, "Oslo", None, 1, None)], SCHEMA))


def test_deduplicate_is_idempotent_and_partition_independent(spark):
    df = spark.createDataFrame([("a", "x", None, i % 3, str(i % 2)) for i in range(60)], SCHEMA)
    keys = ["company", "location", "n"]
    once = clean.deduplicate(df, keys, collation=FOLDED)
    twice = clean.deduplicate(once, keys, collation=FOLDED)
    spread = clean.deduplicate(df.repartition(7), keys, collation=FOLDED)
    assert _rows(once) == _rows(twice) == _rows(spread)


def test_number_duplicates_numbers_copies_consecutively(spark):
    df = spark.createDataFrame([
        ("b", "x", None, 1, "2"), ("b", "x", None, 1, "2"), ("B", "x", None, 1, "1"),
        ("c", "x", None, 2, None)], SCHEMA)
    out = clean.number_duplicates(df, ["company", "location", "industry", "n"], collation=FOLDED)
    got = sorted((r.ID, r.company, r.date) for r in out.collect())
    assert got == [(1, "B", "1"), (1, "c", None), (2, "b", "2"), (3, "b", "2")]
    surplus = clean.find_duplicates(df, ["company", "location", "industry", "n"], collation=FOLDED)
    assert surplus.count() == df.count() - 2


def test_impute_from_peers(spark):
    df = spark.createDataFrame([
        ("Acme", "Oslo", None, 1, None),
        ("ACME", "Oslo", "Travel", 2, None),
        ("acme", "Oslo", "", 3, None),          # '' is a valid donor and binary-smallest
        ("Zed", "Rome", None, 4, None),          # no donor
        (None, "Oslo", None, 5, None),           # NULL key never matches
        ("Zed", None, "Food", 6, None),
    ], SCHEMA)
    out = clean.impute_from_peers(df, "industry", ["company", "location"], collation=FOLDED)
    got = {r.n: r.industry for r in out.collect()}
    assert got == {1: "", 2: "Travel", 3: "", 4: None, 5: None, 6: "Food"}


@pytest.mark.parametrize("inline_limit", [1000, 0])
def test_override_values_inline_and_join(spark, inline_limit):
    # company names made up for the test
    df = spark.createDataFrame([("Ulm's Pantry", "x", None, 1, None), ("ULM'S PANTRY", "y", "Media", 2, None),
                                ("Ulm's Pantry ", "z", "Media", 3, None), (None, "q", "Food", 4, None)], SCHEMA)
    lookup = spark.createDataFrame([("Ulm's Pantry", "Gaming")], "company string, industry string")
    out = clean.override_values(df, "industry", "company", lookup, "company", "industry",
                                collation=FOLDED, inline_limit=inline_limit)
    got = {r.n: r.industry for r in out.collect()}
    assert got == {1: "Gaming", 2: "Gaming", 3: "Media", 4: "Food"}


def test_replace_values_keeps_row_count(spark):
    # deliberately mis-encoded spellings, made up for the test
    df = spark.createDataFrame([("a", "LozÃ©burg", None, 1, None), ("a", "LozÃ©burg ", None, 2, None),
                                ("a", None, None, 3, None)], SCHEMA)
    fixes = spark.createDataFrame([("LozÃ©burg", "Lozéburg")], "bad string, good string")
    out = clean.replace_values(df, "location", fixes, "bad", "good")
    assert {r.n: r.location for r in out.collect()} == {1: "Lozéburg", 2: "LozÃ©burg ", 3: None}


def test_prefix_blank_and_trim_order(spark):
    df = spark.createDataFrame([("a", "b", v, 1, None) for v in
                                ["crypto", "CryptoCurrency", "Crypto Currency ", " Crypto", "", " ", None]], SCHEMA)
    out = clean.canonicalize_prefix(df, "industry", {"Crypto": "Crypto Currency"}, collation=FOLDED)
    out = clean.trim_columns(clean.blank_to_null(out, ["industry"]), ["industry"])
    assert [r.industry for r in out.collect()] == [
        "Crypto Currency", "Crypto Currency", "Crypto Currency", "Crypto", None, "", None]


def test_strip_trailing_then_trim(spark):
    df = spark.createDataFrame([("X..",), ("X. ",), ("X.",), (None,)], "country string")
    out = clean.trim_columns(clean.strip_trailing_chars(df, "country", "."), ["country"])
    assert [r.country for r in out.collect()] == ["X", "X.", "X", None]


def test_drop_all_null_keeps_blank_and_zero(spark):
    df = spark.createDataFrame([(None, None), (0, None), (None, ""), (None, None)], "a int, b string")
    assert clean.drop_all_null(df, ["a", "b"]).count() == 2


def test_as_enum_raises_or_nulls(spark):
    df = spark.createDataFrame([("Adult",), ("N/A",), (None,)], "g string")
    nulled = edit.as_enum(df, "g", ["Young Adult", "Adult"], on_invalid="null")
    assert [r.g for r in nulled.collect()] == ["Adult", None, None]
    assert edit.enum_values(nulled, "g") == ["Young Adult", "Adult"]
    with pytest.raises(Exception):
        edit.as_enum(df, "g", ["Young Adult", "Adult"]).collect()


def test_bucketize_bands(spark):
    df = spark.createDataFrame([(17,), (18,), (25,), (26,), (44,), (45,), (59,), (60,), (99,), (None,)], "age int")
    bins = [(18, 25, "Young Adult"), (26, 44, "Adult"), (45, 59, "Middle Age"), (60, None, "Senior")]
    got = [r.b for r in clean.bucketize(df, "age", bins, "b", default="N/A").collect()]
    assert got == ["N/A", "Young Adult", "Young Adult", "Adult", "Adult", "Middle Age", "Middle Age",
                   "Senior", "Senior", "N/A"]


def test_edits_validate_names(spark):
    df = spark.createDataFrame([(1,)], "a int")
    with pytest.raises(ValueError):
        edit.drop_columns(df, "b")
    with pytest.raises(ValueError):
        edit.rename_columns(df, {"b": "c"})
    out = edit.update(df, {"a": F.lit(5)}, where=F.lit(None).cast("boolean"))
    assert out.first().a == 1
    assert edit.delete(df, F.lit(None).cast("boolean")).count() == 1


def test_empty_input(spark):
    df = spark.createDataFrame([], SCHEMA)
    assert clean.deduplicate(df, ["company"], collation=FOLDED).count() == 0
    assert clean.number_duplicates(df, ["company"], collation=FOLDED).count() == 0
    assert clean.impute_from_peers(df, "industry", ["company", "location"], collation=FOLDED).count() == 0


def test_numbering_splits_a_hot_group_across_tasks(spark):
    # one group holds most rows, all distinct; eight range pieces split it
    rows = [("hot", "x", None, 1, str(i).zfill(4)) for i in range(400)]
    rows += [("HOT", "x", None, 1, "0007")] * 3 + [("cold", "y", None, 2, str(i)) for i in range(5)]
    rows += [(None, None, None, None, "a"), (None, None, None, None, "b")]
    df = spark.createDataFrame(rows, SCHEMA)
    keys = ["company", "location", "industry", "n"]
    split = clean.number_duplicates(df, keys, collation=FOLDED)
    single = clean.number_duplicates(df, keys, collation=FOLDED, split_groups=False)
    assert _rows(split) == _rows(single)
    hot = sorted(r.ID for r in split.collect() if r.company in ("hot", "HOT"))
    assert hot == list(range(1, 404))
    nulls = sorted((r.ID, r.date) for r in split.collect() if r.company is None)
    assert nulls == [(1, "a"), (2, "b")]


def test_numbering_spreads_the_copies_of_one_row(spark):
    df = spark.range(1000).selectExpr("'hot' AS company", "1 AS n").union(spark.createDataFrame([("cold", 2)], "company string, n int"))
    found = clean.number_duplicates(df, ["company"]).collect()
    assert sorted(r.ID for r in found if r.company == "hot") == list(range(1, 1001))
    assert [r.ID for r in found if r.company == "cold"] == [1]
    parts = clean._cut_copies(df.groupBy("company", "n").agg(F.count("*").alias("_copies"))).where("company = 'hot'").collect()
    assert len(parts) == 63 and sum(r["_copies"] for r in parts) == 1000


def test_location_fixes_fold_in_the_cleaning_job_only(spark):
    from tablewash.plans import layoffs
    from tablewash.sources.schemas import LAYOFFS_SCHEMA

    # mis-encoded spellings made up for the test
    raw = spark.createDataFrame([
        ("Acme", "LozÃ©burg", "Retail", 5, None, "3/6/2022", "Seed", "X", 1),
        ("Beta", "LOZÃ©BURG", "Retail", 5, None, "3/6/2022", "Seed", "X", 1),
    ], LAYOFFS_SCHEMA)
    fixes = spark.createDataFrame([("LozÃ©burg", "Lozéburg")], "bad_location string, good_location string")
    overrides = spark.createDataFrame([], "company string, industry string")
    cleaned = layoffs.clean_layoffs(layoffs.LayoffSources(raw, overrides, fixes), materialized=False)
    assert sorted(r.location for r in cleaned.collect()) == ["Lozéburg", "Lozéburg"]
    as_stored = layoffs.fix_locations(raw, fixes)
    assert sorted(r.location for r in as_stored.collect()) == ["LOZÃ©BURG", "Lozéburg"]


def test_convert_date_can_fail_on_invalid_text(spark):
    good = spark.createDataFrame([("3/6/2022",), (None,)], "day string")
    assert [str(r.day) for r in clean.convert_date(good, "day", US_DATE, on_invalid="error").collect()] == ["2022-03-06", "None"]
    bad = spark.createDataFrame([("2/30/2022",)], "day string")
    assert clean.convert_date(bad, "day", US_DATE).first().day is None
    with pytest.raises(Exception, match="invalid date in day: 2/30/2022"):
        clean.convert_date(bad, "day", US_DATE, on_invalid="error").collect()
