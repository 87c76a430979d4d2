import bisect
import random
from collections import Counter, defaultdict

import duckdb
import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tablewash.llm import exact_dedup
from tablewash.llm.packing import pack, plan_sequences


def test_identical_texts_equal_sql(spark):
    """Invented texts that differ late, early, in length or not at all."""
    rng = random.Random(4)
    base = "".join(rng.choices("abcé ", k=3000))
    texts = [None, "", " ", "alone", base, base[:-1] + "x", base[:400] + "y" + base[401:], base[:32], base[:33], base[:288], base[:289], "a\0", "a"]
    rows = [(i, rng.choice(texts), "x") for i in range(78)] + [(78, "only here", "x"), (79, base + "end", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, group string")
    found = exact_dedup.identical_texts(docs).select("id", "keep_id", "group_size", "kept", "text_sha256")
    documents = docs.toPandas()
    assert len(documents) == 80
    expected = duckdb.sql(exact_dedup.EXACT_DEDUP_SQL).fetchall()
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_identical_rows_and_null_ids_keep_one(spark):
    docs = spark.createDataFrame([(None, "t" * 50), (3, "t" * 50), (3, "t" * 50), (None, "u"), (None, "u")], "doc_id long, text string")
    found = exact_dedup.identical_texts(docs).collect()
    assert Counter((r.text_sha256, r.kept) for r in found if r.kept).total() == 2
    assert {(r.keep_id, r.group_size) for r in found} == {(3, 3), (None, 2)}
    assert exact_dedup.identical_texts(docs.limit(0)).count() == 0


def best_fit_decreasing(lengths, capacity):
    gaps, count = [], 0
    for length in sorted(lengths, reverse=True):
        at = bisect.bisect_left(gaps, length)
        count += at == len(gaps)
        bisect.insort(gaps, (gaps.pop(at) if at < len(gaps) else capacity) - length)
    return count


@settings(max_examples=60, deadline=None, derandomize=True)
@given(st.lists(st.integers(1, 40), max_size=80))
def test_plan_uses_every_item_once(lengths):
    plan = plan_sequences(dict(Counter(lengths)), 40)
    used = Counter()
    for n, parts in plan:
        assert n > 0 and sum(parts) <= 40
        for part in parts:
            used[part] += n
    assert used == Counter(lengths)


def test_exact_complements_leave_no_gap():
    assert sum(n for n, _ in plan_sequences({30: 5, 10: 2, 6: 3, 4: 3}, 40)) == 5
    assert sum(n for n, _ in plan_sequences({25: 4, 5: 12}, 40)) == 4


def test_sequences_have_no_gaps_or_overlaps(spark):
    rng = random.Random(1)
    rows = [(rng.choice([7, 7, 7, rng.randint(1, 100)]), "same" if rng.random() < 0.5 else str(k), k) for k in range(3000)]
    items = spark.createDataFrame(rows, "length long, name string, offset int").drop("offset").repartition(5)
    packed = pack(items, 100).collect()
    assert Counter((r.length, r.name) for r in packed) == Counter((a, b) for a, b, _ in rows)
    sequences = defaultdict(list)
    for r in packed:
        sequences[r.sequence_id].append((r.offset, r.length))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 100
    assert len(sequences) <= best_fit_decreasing([r[0] for r in rows], 100)
    assert pack(items.limit(0), 100).count() == 0


def test_evenly_spread_lengths_need_no_more_than_best_fit():
    lengths = np.random.default_rng(1).integers(1, 4097, 1500)
    plan = plan_sequences(dict(Counter(lengths.tolist())), 4096)
    assert sorted(x for n, sequence in plan for x in sequence * n) == sorted(lengths.tolist())
    assert sum(n for n, _ in plan) <= 1.02 * lengths.sum() / 4096 + 1
