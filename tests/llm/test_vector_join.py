import numpy as np
import pytest

from tablewash.llm import vector_join


def brute_force(rows, least):
    good = [(i, np.array(v, float)) for i, v in rows if v and len(v) == 5 and all(x is not None and np.isfinite(x) for x in v) and any(v)]
    links, group = {}, {k: i for k, (i, _) in enumerate(good)}
    unit = np.array([v / np.linalg.norm(v) for _, v in good])
    close = unit @ unit.T >= least
    while True:
        wider = {k: min(group[j] for j in np.flatnonzero(close[k])) for k in group}
        if wider == group:
            break
        group = wider
    links = [(i, int(close[k].sum()) - 1, group[k]) for k, (i, _) in enumerate(good)]
    ids = {k for k, _ in good}
    return sorted(links + [(i, 0, i) for i, _ in rows if i not in ids])


@pytest.mark.parametrize("block", [16, 1024])
def test_links_and_groups_equal_brute_force(spark, monkeypatch, block):
    """Invented vectors in clusters and chains, with copies and unusable ones."""
    monkeypatch.setattr(vector_join, "BLOCK_ROWS", block)
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(60, 5))
    vectors = [(centres[k % 60] + rng.normal(size=5) * 0.25).tolist() for k in range(700)]
    vectors += vectors[:30] + [vectors[0]] * 20
    vectors += [None, [], [0.0] * 5, [1.0, None, 0.0, 0.0, 0.0], [float("nan")] * 5, [float("inf"), 0.0, 0.0, 0.0, 0.0], [1.0, 2.0]]
    rows = list(enumerate(vectors, 5))
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(4)
    found = vector_join.similar_vectors(table, least=0.97)
    assert sorted(map(tuple, found.collect())) == brute_force(rows, 0.97)


def test_an_empty_table(spark):
    assert vector_join.similar_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def test_vectors_of_every_length_are_linked(spark):
    rows = [(1, [1.0, 0.0, 0.0]), (2, [1.0, 0.1, 0.0]), (3, [0.0, 1.0, 0.0]), (4, [1.0, 0.0]), (5, [1.0, 0.1]), (6, [2.0]), (7, None)]
    found = vector_join.similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    assert sorted(map(tuple, found.collect())) == [(1, 1, 1), (2, 1, 1), (3, 0, 3), (4, 1, 4), (5, 1, 4), (6, 0, 6), (7, 0, 7)]
