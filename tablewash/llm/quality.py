"""Text quality by a regularised quadratic discriminant over document statistics.

Each text becomes a short vector of transformed statistics.  Both classes get a mean and a
covariance, shrunk towards the pooled covariance and its diagonal.  A text's score comes from the
difference of its two log-densities, each a Mahalanobis distance through a stored Cholesky factor.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewash.llm.hashing import WORD_CODES, RangeHash, word_bounds
from tablewash.llm.rows import add_columns, flat, in_slices, text_bytes

#: Byte classes whose shares of the text are statistics.
BYTE_CLASSES = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:", b"!?", b"|<>{}[]\\/_=+~^`", b"#$%&*@", b"\"'()-", b"\n", b" \t\r", bytes(range(128, 256))]
_CLASS = np.full(256, len(BYTE_CLASSES))
for _k, _members in enumerate(BYTE_CLASSES):
    _CLASS[list(_members)] = _k
STATISTICS = len(BYTE_CLASSES) + 6


def statistics(text: np.ndarray) -> np.ndarray:
    """Size, shares of byte classes, word lengths, repetition and marked words of a text."""
    size = len(text)
    shares = np.bincount(_CLASS[text], minlength=len(BYTE_CLASSES) + 1)[:-1] / max(size, 1)
    start, stop = word_bounds(text)
    n = max(len(start), 1)
    lengths = stop - start
    distinct = len(np.unique(RangeHash(text, WORD_CODES).ranges(start, stop))) if len(start) else 0
    marked = np.isin(_CLASS[text[stop - 1]], (3, 4, 5)).sum() if len(start) else 0
    capitals = (_CLASS[text[start]] == 0).sum() if len(start) else 0
    words = [np.log1p(len(start)), np.log1p(lengths.sum() / n), np.log1p(lengths.max(initial=0)), distinct / n, np.sqrt(marked / n), np.sqrt(capitals / n)]
    return np.concatenate((np.sqrt(shares), words))


@dataclass
class QualityModel:
    """Means, inverse Cholesky factors and log-determinants of both classes, and their log-odds."""

    means: np.ndarray
    factors: np.ndarray
    log_determinants: np.ndarray
    log_odds: float

    def score(self, values: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row of statistics."""
        density = [-0.5 * (((values - m) @ f.T) ** 2).sum(1) - 0.5 * d
                   for m, f, d in zip(self.means, self.factors, self.log_determinants, strict=True)]
        return 1 / (1 + np.exp(-np.clip(density[1] - density[0] + self.log_odds, -500, 500)))


def with_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` without the text, with its ``statistics``; NULL counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            values, offsets = flat(batch.column("bytes"))
            found = [statistics(values[a:b]) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(found, pa.list_(pa.float64()))], ["row", "statistics"])

    row = F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != text_col), F.lit(0).alias("__"))
    return add_columns(docs.select(row.alias("row"), text_bytes(text_col).alias("bytes")), run, "statistics array<double>").drop("__")


def _moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of 1, x and x x' for each class, over one task."""
    total = np.zeros((2, STATISTICS + 1, STATISTICS + 1))
    for batch in batches:
        if batch.num_rows:
            label = np.array(batch.column("label").to_pylist())
            values = np.hstack([np.ones((len(label), 1)), np.array(batch.column("statistics").to_pylist())])
            for k in (0, 1):
                total[k] += values[label == k].T @ values[label == k]
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["place", "value"])


def fit_quality(labelled: DataFrame, label_col: str = "quality", shrink: float = 0.1) -> QualityModel:
    """Fit on all rows of ``labelled``, which has ``statistics`` and a label of 0 or 1.

    ``shrink`` is the part of each class covariance taken from the pooled one, and of that from its
    diagonal.  Rows with other labels are left out; without any rows every text scores one half.
    """
    rows = labelled.where(F.col(label_col).isin(0, 1)).select(F.col(label_col).cast("int").alias("label"), "statistics")
    sums = rows.mapInArrow(_moments, "place long, value double").groupBy("place").agg(F.sum("value").alias("value")).toPandas()
    total = np.zeros((2, STATISTICS + 1, STATISTICS + 1))
    total.ravel()[sums["place"].to_numpy(np.int64)] = sums["value"]
    counts = np.maximum(total[:, 0, 0], 1)
    means = total[:, 0, 1:] / counts[:, None]
    covariances = total[:, 1:, 1:] / counts[:, None, None] - means[:, :, None] * means[:, None, :]
    pooled = (covariances * (counts / counts.sum())[:, None, None]).sum(0)
    pooled = (1 - shrink) * pooled + shrink * np.diag(np.diag(pooled)) + 1e-6 * np.eye(STATISTICS)
    factors = [np.linalg.cholesky((1 - shrink) * c + shrink * pooled) for c in covariances]
    return QualityModel(means, np.array([np.linalg.inv(f) for f in factors]),
                        np.array([2 * np.log(np.diag(f)).sum() for f in factors]), float(np.log(counts[1] / counts[0])))


def score_quality(described: DataFrame, model: QualityModel) -> DataFrame:
    """``described`` with ``score`` in place of its ``statistics``: 1 is good text, 0 is junk."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches, 4096):
            values = np.array(batch.column("statistics").to_pylist(), float).reshape(-1, STATISTICS)
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(model.score(values))], ["row", "score"])

    row = F.struct(*(F.col(f"`{c}`") for c in described.columns if c != "statistics"))
    return add_columns(described.select(row.alias("row"), "statistics"), run, "score double")
