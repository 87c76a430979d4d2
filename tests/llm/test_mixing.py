import math
from collections import Counter, defaultdict
from fractions import Fraction

from pyspark.sql import functions as F

from tablewash.llm import mixing

DOCS = "doc_id long, text string, source string, target string"


def expected_targets(sizes, weights, most):
    """Share by weight, stop the sources above their limit, and share the rest again until none is above."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[k % len(weights)] for k, s in enumerate(names)}
    full = set()
    while True:
        rest = sum(sizes.values()) - sum(most * sizes[s] for s in full)
        open_weight = sum(w for s, w in weight.items() if s not in full)
        share = {s: most * sizes[s] if s in full else Fraction(rest * weight[s], open_weight) for s in names}
        above = {s for s in names if share[s] > most * sizes[s]}
        if not above:
            return share
        full |= above


def test_mix_of_sources(spark):
    """Invented texts: one source with a third of the rows, small ones, one without a name, and long and empty texts."""
    rows = [(k, "w " * (1 + k * k % 90), f"s{k % 9}" if k % 3 else "hot", "kept") for k in range(900)]
    rows += [(1000, "word\t" * 30_000, "hot", ""), (1001, "few words", "small", ""), (1002, "few words", "small", ""), (1003, None, "empty", ""), (1004, " ", None, ""),
             (1005, "one two", None, None), (None, "no id", "é", ""), (7, "w", "s1", ""), (7, "w", "s1", "")]
    docs = spark.createDataFrame(rows, DOCS)
    mix = mixing.mix_sources(docs.repartition(5), block_words=64, shard_blocks=50)
    placed, pieces = mix.documents.collect(), mix.pieces.collect()
    assert len(placed) == len(rows)
    sizes = Counter()
    for r in placed:
        sizes[r.source] += r.size
    want = expected_targets(sizes, (5, 2, 1), 3)
    assert all(math.isclose(r.target, want[r.source], abs_tol=1e-6) and r.source_size == sizes[r.source] for r in placed)

    name = {r.source_number: r.source for r in placed}
    taken, runs, by_shard = Counter(), defaultdict(list), defaultdict(list)
    for p in pieces:
        taken[name[p.source_number]] += p.stop - p.start
        runs[p.source_number, p.offset, p["round"]].append((p.start, p.stop))
        by_shard[p.shard].append(p)
    assert all(abs(taken[s] - want[s]) <= 0.5 for s in sizes)
    length = {(r.source_number, r.offset): r["size"] for r in placed if r["size"]}
    for (source, offset, round_), spans in runs.items():
        spans.sort()
        assert round_ < 3 and all(a[1] <= b[0] for a, b in zip(spans, spans[1:])) and spans[-1][1] <= length[source, offset]
    assert all(sorted(p.place for p in shard) == list(range(1, len(shard) + 1)) for shard in by_shard.values())

    again = mixing.mix_sources(docs.repartition(3), block_words=64, shard_blocks=50)
    assert Counter(map(tuple, again.pieces.collect())) == Counter(map(tuple, pieces))


def test_quotas_are_dealt_out_exactly(spark):
    blocks = {0: 500, 1: 0, 2: 33, 3: 1}
    sources = spark.createDataFrame(list(blocks.items()), "source_number int, blocks long")
    shards = mixing.shard_quotas(sources, 16, seed=1).collect()
    size, places = Counter(), defaultdict(list)
    for r in shards:
        size[r.shard] += r.blocks
        places[r.source_number] += range(r.first_block, r.first_block + r.blocks)
    assert len(size) == 34 and set(size.values()) <= {15, 16}
    assert {s: sorted(p) for s, p in places.items()} == {s: list(range(n)) for s, n in blocks.items() if n}


def test_draws_follow_the_hypergeometric_distribution(spark):
    for whole, marked, drawn in [(50, 20, 25), (10, 9, 5), (7, 7, 3), (7, 0, 3), (4000, 1000, 2000), (1, 1, 0)]:
        numbers = [F.lit(n).cast("long") for n in (whole, marked, drawn)]
        chances = spark.range(200).select(((F.col("id") + 0.5) / 200).alias("chance"))
        got = [r[0] for r in chances.select(mixing.hypergeometric(F.col("chance"), *numbers)).collect()]
        below, want = 0, []
        value = max(0, drawn - (whole - marked))
        for k in range(200):
            while Fraction(below + math.comb(marked, value) * math.comb(whole - marked, drawn - value), math.comb(whole, drawn)) < Fraction(2 * k + 1, 400):
                below += math.comb(marked, value) * math.comb(whole - marked, drawn - value)
                value += 1
            want.append(value)
        assert got == want


def test_empty_tables(spark):
    for rows in ([], [(1, None, "a", None)]):
        mix = mixing.mix_sources(spark.createDataFrame(rows, DOCS))
        assert [r.target for r in mix.documents.collect()] == [0.0] * len(rows) and mix.pieces.count() == 0
