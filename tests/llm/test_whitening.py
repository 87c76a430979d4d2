import numpy as np

from tablewash.llm import whitening


def test_components_equal_a_direct_covariance(spark):
    """Invented vectors of unequal spread, with copies and unusable ones."""
    rng = np.random.default_rng(1)
    vectors = (rng.normal(size=(300, 6)) * [5, 3, 2, 1, 0.5, 0.2] + 40) @ np.linalg.qr(rng.normal(size=(6, 6)))[0]
    rows = [v.tolist() for v in vectors] + [vectors[0].tolist()] * 100
    rows += [None, [1.0, None, 0.0, 0.0, 0.0, 0.0], [float("nan")] * 6, [float("inf")] + [0.0] * 5, [7.5, -1.0]]
    table = spark.createDataFrame([(k, v, "kept") for k, v in enumerate(rows)], "id long, embedding array<double>, whitened string")
    model = whitening.fit_whitening(table, components=3)
    found = {r.id: r for r in whitening.whiten(table, model).collect()}
    assert set(found) == {*range(400), 404}
    assert found[404].units == [1920, -256, 0, 0, 0, 0]

    units = np.floor(np.vstack([vectors, [7.5, -1, 0, 0, 0, 0]]) * 256)
    covariance = np.cov(units.T, bias=True)
    assert model.count == 301 and model.sums == units.sum(0).tolist()
    assert np.allclose(model.variances, np.linalg.eigvalsh(covariance)[::-1][:3], rtol=1e-12)
    assert np.allclose(model.explained, model.variances / np.trace(covariance), rtol=1e-12)
    assert np.allclose(covariance @ model.axes.T, model.axes.T * model.variances, atol=1e-6)
    got = np.array([found[k].whitened for k in [*range(300), 404]])
    assert np.allclose(got.mean(0), 0, atol=1e-10) and np.allclose(np.cov(got.T, bias=True), np.eye(3), atol=1e-10)
    assert model.identity_error < 1e-10
    assert found[0].whitened == found[300].whitened


def test_squares_are_exact():
    rng = np.random.default_rng(3)
    values = rng.integers(-(2**46), 2**46, size=(1000, 3))
    assert whitening.sums_of_squares(values) == [sum(int(v) ** 2 for v in column) for column in values.T]


def test_tables_without_spread(spark):
    schema = "id long, embedding array<float>"
    for rows in ([], [(1, None)], [(1, [])]):
        assert whitening.fit_whitening(spark.createDataFrame(rows, schema)) is None
    same = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], schema)
    model = whitening.fit_whitening(same)
    assert model.identity_error == 0 and model.explained.tolist() == [0, 0]
    assert [r.whitened for r in whitening.whiten(same, model).collect()] == [[None, None]] * 2
    line = spark.createDataFrame([(k, [float(k), 2.0 * k]) for k in range(9)], schema)
    model = whitening.fit_whitening(line)
    assert model.variances[1] == 0 and model.identity_error < 1e-12
    assert all(r.whitened[1] is None for r in whitening.whiten(line, model).collect())
