import random
from collections import Counter

import pytest

from tablewash.llm.suffix_dedup import drop_repeats


def brute_force(texts, width):
    texts = [(t or "").encode() for t in texts]
    seen = Counter(t[i : i + width] for t in texts for i in range(len(t) - width + 1))
    kept = []
    for t in texts:
        gone = bytearray(len(t))
        for i in range(len(t) - width + 1):
            if seen[t[i : i + width]] > 1:
                gone[i : i + width] = b"\1" * width
        kept.append((bytes(b for b, g in zip(t, gone, strict=True) if not g), sum(gone)))
    return kept


def sample_texts(seed):
    """Invented texts with shared passages, copies, periodic parts, NULLs and accents."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdeéß", k=rng.randint(1, 7))) for _ in range(300)]
    prose = lambda n: " ".join(rng.choices(words, k=n))
    passages = [prose(25) for _ in range(4)]
    texts = [None, "", "short", "a" * 300, "ab" * 120 + prose(10), "ab" * 90, "\0" * 90]
    for _ in range(60):
        parts = [prose(rng.randint(1, 60)) for _ in range(3)]
        for _ in range(rng.randint(0, 2)):
            parts.insert(rng.randint(0, 3), rng.choice(passages))
        texts.append(" ".join(parts))
    return texts + texts[10:14] + [texts[20][:-3] + "x", texts[21] + texts[21]]


@pytest.mark.parametrize("seed,shard_runs", [(1, 4096), (2, 4096), (3, 3)])
def test_removes_what_brute_force_removes(spark, seed, shard_runs):
    texts = sample_texts(seed)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, kept string")
    out = drop_repeats(docs, width=60, shard_runs=shard_runs).collect()
    assert len(out) == len(texts)
    expected = brute_force(texts, 60)
    for row in out:
        kept, gone = expected[row.doc_id]
        assert (bytes(row.kept), sum(s.stop - s.start for s in row.removed)) == (kept, gone)


def test_repeated_rows_and_ids_and_an_empty_table(spark):
    text = "".join(random.Random(5).choices("abcdefgh ", k=200))
    rows = [(None, text), (None, text), (1, "other " + "y" * 10), (1, text[:50])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(len(r.kept) for r in drop_repeats(docs, width=60).collect()) == [0, 0, 16, 50]
    assert drop_repeats(docs.limit(0), width=60).count() == 0
