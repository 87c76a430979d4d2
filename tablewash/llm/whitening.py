"""Whitening of vectors with a covariance found by polarisation.

The variance of a sum of two dimensions holds their covariance:
``2 cov(a, b) = var(a + b) - var(a) - var(b)``.  So it is enough to add up squares, of every dimension
and of every sum of two.  Entries are whole numbers of a small unit, and squares of their exact
distances from the mean are added exactly, so the covariances are exact too, in whatever order the
rows arrive.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewash.llm.rows import add_columns, in_slices, store

HALF = 24  # squares are taken of numbers cut into an upper part and this many lower bits
LARGEST = 1 << 46


@dataclass(frozen=True, eq=False)
class Whitening:
    """Mean and leading components of a list of vectors.

    ``axes`` has a row a component, by falling ``variances``; ``explained`` is the share of all
    variance.  ``identity_error`` is the largest entry of the whitened list's covariance, less the
    identity, over the components that vary.
    """

    unit: int
    count: int
    sums: list[int]
    axes: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float


def with_units(vectors: DataFrame, column: str, unit: int, size: int | None = None) -> DataFrame:
    """Rows whose vector has finite entries only, with the column ``units``: entries times ``unit``, rounded down.

    Vectors shorter than ``size`` are filled up with zeros.
    """
    finite = F.forall(column, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    units = F.transform(column, lambda c: F.floor(c.cast("double") * unit))
    if size is not None:
        units = F.concat(units, F.array_repeat(F.lit(0).cast("long"), F.lit(size) - F.size(units)))
    return vectors.where(F.coalesce(finite, F.lit(False))).withColumn("units", units)


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), size)


def sums_of_squares(values: np.ndarray) -> list[int]:
    """Exact column sums of squares, for up to 32768 rows of whole numbers below 2**47."""
    high, low = values >> HALF, values & ((1 << HALF) - 1)
    parts = ((high * high).sum(0), (high * low).sum(0), (low * low).sum(0))
    return [(int(a) << 2 * HALF) + (int(b) << HALF + 1) + int(c) for a, b, c in zip(*parts, strict=True)]


def _squares(count: int, sums: list[int]):
    """Sums of squared centred entries (``a = b``) and of squared sums of two; all are ``count`` times too long."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size, total = len(sums), {}
        for batch in in_slices(batches, 4096):
            centred = count * _matrix(batch.column("units"), size) - np.array(sums)
            for a in range(size):
                both = centred[:, a:] + centred[:, a : a + 1]
                both[:, 0] = centred[:, a]
                for b, square in enumerate(sums_of_squares(both), a):
                    total[a, b] = total.get((a, b), 0) + square
        if total:
            a, b = zip(*total, strict=True)
            squares = pa.array([str(s) for s in total.values()])
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int32()), pa.array(b, pa.int32()), squares], ["a", "b", "square"])

    return run


def covariance(squares: dict[tuple[int, int], int], count: int, size: int) -> np.ndarray:
    """Covariances from the sums of :func:`_squares`, each rounded once."""
    out = np.empty((size, size))
    for (a, b), square in squares.items():
        cross = square if a == b else Fraction(square - squares[a, a] - squares[b, b], 2)
        out[a, b] = out[b, a] = Fraction(cross, count**3)
    return out


def _whitened(model: Whitening, units: np.ndarray) -> np.ndarray:
    """Components of each vector; NaN where a component does not vary."""
    centred = (model.count * units - np.array(model.sums)) / model.count
    with np.errstate(divide="ignore", invalid="ignore"):
        return np.where(model.variances > 0, centred @ model.axes.T / np.sqrt(model.variances), np.nan)


def _products(model: Whitening):
    """Sums of products of whitened components."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(model.axes),) * 2)
        for batch in in_slices(batches, 4096):
            values = _whitened(model, _matrix(batch.column("units"), len(model.sums)))
            total += values.T @ values
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["place", "value"])

    return run


def fit_whitening(vectors: DataFrame, column: str = "embedding", components: int = 4, unit: int = 256) -> Whitening | None:
    """Leading components of the distinct vectors of a table; None if no vector is usable.

    Vectors that are NULL or hold a NULL or non-finite entry are left out, repeated ones count once,
    and short ones are filled up with zeros.  Components along which nothing varies get variance 0.
    Raises ``OverflowError`` if entries times rows pass 2**46 units.
    """
    size = with_units(vectors, column, unit).agg(F.max(F.size("units"))).first()[0]
    if not size:
        return None
    listed = store(with_units(vectors.select(column), column, unit, size).select("units").distinct(), "whitening")
    entries = listed.select(F.posexplode("units")).groupBy("pos").agg(F.sum("col").alias("sum"), F.max(F.abs("col")).alias("most"), F.count("*").alias("count"))
    by_place = sorted(entries.collect())  # a row a dimension
    count, sums = by_place[0]["count"], [r["sum"] for r in by_place]
    if 2 * count * max(r["most"] for r in by_place) > LARGEST:
        raise OverflowError("entries are too large for exact squares; use a coarser unit")
    found = listed.mapInArrow(_squares(count, sums), "a int, b int, square string").groupBy("a", "b").agg(F.sum(F.col("square").cast("decimal(38,0)")).alias("square"))
    matrix = covariance({(r["a"], r["b"]): int(r["square"]) for r in found.collect()}, count, size)  # a row a pair of dimensions
    variances, axes = np.linalg.eigh(matrix)
    variances, axes = variances[::-1][:components], axes.T[::-1][:components]
    whole = np.trace(matrix)
    variances = np.where(variances > size * np.finfo(float).eps * whole, variances, 0.0)
    explained = variances / whole if whole else variances
    model = Whitening(unit, count, sums, axes, variances, explained, 0.0)
    products = listed.mapInArrow(_products(model), "place long, value double").groupBy("place").agg(F.sum("value").alias("value")).collect()
    error = np.zeros(len(axes) ** 2)
    error[[r["place"] for r in products]] = [r["value"] / count for r in products]
    error = np.abs(error.reshape(len(axes), -1) - np.eye(len(axes)))[np.ix_(variances > 0, variances > 0)]
    return Whitening(unit, count, sums, axes, variances, explained, float(error.max(initial=0)))


def whiten(vectors: DataFrame, model: Whitening, column: str = "embedding") -> DataFrame:
    """Rows with a usable vector, with ``units`` and ``whitened``, which replace columns of the same name.

    ``whitened`` holds the components of each vector's distance from the mean, in standard
    deviations; NULL for a component that does not vary.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches, 4096):
            values = _whitened(model, _matrix(batch.column("units"), len(model.sums)))
            offsets = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
            whitened = pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.ravel(), from_pandas=True))
            yield pa.RecordBatch.from_arrays([batch.column("row"), batch.column("units"), whitened], ["row", "units", "whitened"])

    row = F.struct(*(F.col(f"`{c}`") for c in vectors.columns)).alias("row")
    usable = with_units(vectors.select(row, F.col(column).alias("vector")), "vector", model.unit, len(model.sums))
    return add_columns(usable.select("row", "units"), run, "units array<bigint>, whitened array<double>")
