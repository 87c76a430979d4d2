"""Properties of the cleaning operators on random small tables, against brute force in Python."""

import unicodedata

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tablewash.functions import FOLDED
from tablewash.operators import clean

# Letters that differ only in case or accent, plus a space, so that folding matters.
ALPHABET = ["a", "A", "á", "b", "B", " "]
TEXT = st.one_of(st.none(), st.text(alphabet=ALPHABET, min_size=0, max_size=3))
ROWS = st.lists(st.tuples(TEXT, st.one_of(st.none(), st.integers(0, 2)), TEXT), min_size=0, max_size=40)
SCHEMA = "k string, n int, v string"
SETTINGS = settings(max_examples=12, deadline=None, derandomize=True,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


def _fold(s):
    if s is None:
        return None
    return "".join(c for c in unicodedata.normalize("NFD", s) if not unicodedata.combining(c)).lower()


def _binary_key(row):
    # binary order, ascending, NULLs last
    return tuple((v is None, "" if v is None else v) for v in row)


def _expected_numbers(rows):
    groups = {}
    for r in rows:
        groups.setdefault((_fold(r[0]), r[1]), []).append(r)
    out = []
    for members in groups.values():
        for i, r in enumerate(sorted(members, key=_binary_key), start=1):
            out.append((i, *r))
    return sorted(out, key=repr)


@SETTINGS
@given(ROWS)
def test_numbering_matches_brute_force(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    for split in (True, False):
        got = clean.number_duplicates(df, ["k", "n"], collation=FOLDED, split_groups=split)
        assert sorted((tuple(r) for r in got.collect()), key=repr) == _expected_numbers(rows)


@SETTINGS
@given(ROWS)
def test_duplicates_and_survivors_partition_the_input(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    kept = clean.deduplicate(df, ["k", "n"], collation=FOLDED)
    surplus = clean.find_duplicates(df, ["k", "n"], collation=FOLDED).drop("ID")
    together = sorted((tuple(r) for r in kept.unionByName(surplus).collect()), key=repr)
    assert together == sorted(rows, key=repr)
    again = clean.deduplicate(kept, ["k", "n"], collation=FOLDED)
    assert sorted(again.collect(), key=repr) == sorted(kept.collect(), key=repr)


@SETTINGS
@given(ROWS)
def test_imputation_keeps_rows_and_values(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    out = clean.impute_from_peers(df, "v", ["k"], collation=FOLDED).collect()
    assert len(out) == len(rows)
    donors = {}
    for k, _, v in rows:
        if k is not None and v is not None:
            f = _fold(k)
            donors[f] = v if f not in donors else min(donors[f], v)
    expected = sorted(((k, n, v if v is not None else donors.get(_fold(k)) if k is not None else None)
                       for k, n, v in rows), key=repr)
    assert sorted((tuple(r) for r in out), key=repr) == expected
