import random
import re

import numpy as np

from tablewash.llm.ngram_join import Prefixes, similar_groups


def brute_force(texts):
    sets = []
    for t in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return [(len(s), g) for s, g in zip(sets, group, strict=True)]


def sample_texts():
    """Invented texts: near copies in chains, shared passages, short texts and NULLs."""
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdEFGé", k=rng.randint(1, 6))) for _ in range(400)]
    boilerplate = rng.choices(words, k=40)
    texts = [None, "", " \t", "one two", "ONE  two", "one two three", "a b c d e", "a b c d e f"]
    for _ in range(40):
        base = rng.choices(words, k=rng.randint(5, 120)) + boilerplate * rng.randint(0, 1)
        for _ in range(rng.randint(1, 8)):
            texts.append(" ".join(base))
            for _ in range(rng.randint(0, 2)):
                base = list(base)
                base[rng.randrange(len(base))] = rng.choice(words)
    return texts + [t and t.upper() for t in texts[10:20]] + [" ".join(boilerplate)] * 3


def test_groups_equal_brute_force(spark):
    texts = sample_texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    found = {r.id: (r.size, r.component) for r in similar_groups(docs).collect()}
    assert [found[i] for i in range(len(texts))] == brute_force(texts)


def test_frequent_shingles_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr("tablewash.llm.ngram_join.FREQUENT_PLACES", 3)
    monkeypatch.setattr("tablewash.llm.ngram_join.LIST_PART", 4)
    texts = sample_texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(2)
    found = {r.id: (r.size, r.component) for r in similar_groups(docs).collect()}
    assert [found[i] for i in range(len(texts))] == brute_force(texts)


def test_repeated_ids_and_an_empty_table(spark):
    rows = [(None, "a b c"), (7, "a b c"), (7, "a b c"), (7, "x y z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted((r.id or 0, r.component) for r in similar_groups(docs).collect()) == [(0, 7), (7, 7), (7, 7), (7, 7)]
    assert similar_groups(docs.limit(0)).count() == 0


def test_longer_prefixes_of_similar_sets_share_enough():
    rng = np.random.default_rng(11)
    frequent = np.sort(rng.choice(4000, 3500, replace=False)).astype(np.uint64)  # so that most prefixes hold some
    prefixes = Prefixes(frequent, rng.integers(64, 100_000, 3500), 80)
    longer = 0
    for _ in range(500):
        both = rng.choice(4000, rng.integers(2, 400), replace=False).astype(np.uint64)
        a, b = (np.sort(both[rng.random(len(both)) > 0.1]) for _ in "ab")
        if 100 * len(np.intersect1d(a, b)) >= 80 * len(np.union1d(a, b)) > 0:
            (first, m), (second, n) = prefixes.of(a), prefixes.of(b)
            assert len(np.intersect1d(first, second)) >= min(m, n)
            longer += m != n
    assert longer
