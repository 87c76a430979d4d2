"""Vectorised hashing of byte ranges, words and word shingles."""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_random = np.random.default_rng(20240607)
BYTE_CODES = _random.integers(1, 2**63, 256, dtype=np.uint64)
WORD_CODES = BYTE_CODES.copy()
WORD_CODES[ord("a") : ord("z") + 1] = WORD_CODES[ord("A") : ord("Z") + 1]
SEPARATOR = np.zeros(256, bool)
SEPARATOR[[0x20, *range(0x09, 0x0E)]] = True
_PLACES = _random.integers(1, 2**63, 64, dtype=np.uint64) | np.uint64(1)
_PRIME = 2**31 - 1
_PRIME_BASE = 1_327_217_885
_tables: list[np.ndarray] = [np.ones(1, np.uint64)] * 4


def _shorter(x: np.ndarray) -> np.ndarray:
    """Numbers of at most 32 bits with the remainders of ``x``, below 2**62, by the prime; its bits are all ones."""
    return (x & np.uint64(_PRIME)) + (x >> np.uint64(31))


def _modulo(x: np.ndarray) -> np.ndarray:
    """``x`` modulo the prime."""
    x = _shorter(_shorter(x))
    return np.where(x >= _PRIME, x - np.uint64(_PRIME), x)


def _powers(n: int) -> list[np.ndarray]:
    """Powers of a base and of its inverse modulo 2**64, then modulo the prime, at least ``n`` of each."""
    if len(_tables[0]) < n:
        size = 1 << (n - 1).bit_length()
        for k, base in enumerate((_BASE, pow(_BASE, -1, 2**64))):
            factors = np.full(size, base, np.uint64)
            factors[0] = 1
            _tables[k] = np.multiply.accumulate(factors)
        for k, base in enumerate((_PRIME_BASE, pow(_PRIME_BASE, -1, _PRIME)), 2):
            powers = np.ones(1, np.uint64)
            while len(powers) < size:
                powers = np.concatenate((powers, _modulo(powers * np.uint64(pow(base, len(powers), _PRIME)))))
            _tables[k] = powers
    return _tables


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread each value's bits over the whole word."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class RangeHash:
    """Hashes of any byte ranges of one text from running sums.

    Sums modulo a power of two are fast and have many digits, but some regular texts, such as
    Thue-Morse sequences, get equal ones.  Sums modulo a prime tell those apart.
    """

    def __init__(self, text: np.ndarray, codes: np.ndarray = BYTE_CODES):
        n = len(text)
        power, self._inverse, prime_power, self._prime_inverse = _powers(n + 1)
        self._sums, self._prime_sums = np.zeros(n + 1, np.uint64), np.zeros(n + 1, np.uint64)
        np.cumsum(codes[text] * power[:n], out=self._sums[1:])
        np.cumsum(_shorter((codes >> np.uint64(33))[text] * prime_power[:n]), out=self._prime_sums[1:])

    def ranges(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        second = _modulo(_modulo(self._prime_sums[stop] - self._prime_sums[start]) * self._prime_inverse[start])
        return mixed((self._sums[stop] - self._sums[start]) * self._inverse[start] ^ mixed(second))

    def every(self, width: int) -> np.ndarray:
        """The unmixed hash of each range of ``width`` bytes, in order."""
        sums = self._sums
        return (sums[width:] - sums[:-width]) * self._inverse[: len(sums) - width]


def word_bounds(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and stops of the words between ASCII white space."""
    gaps = np.ones(len(text) + 2, bool)
    gaps[1:-1] = SEPARATOR[text]
    edges = np.flatnonzero(gaps[1:] != gaps[:-1])
    return edges[::2], edges[1::2]


def shingles(text: np.ndarray, width: int = 5) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``width`` words, A-Z as a-z.

    A text with fewer words has one shingle, its whole sequence; one without words has none.
    """
    start, stop = word_bounds(text)
    n = len(start)
    if n == 0:
        return np.zeros(0, np.uint64)
    words = RangeHash(text, WORD_CODES).ranges(start, stop)
    if n < width:
        return mixed((words * _PLACES[:n]).sum(keepdims=True) + np.uint64(n))
    total = np.full(n - width + 1, width, np.uint64)
    for k in range(width):
        total += words[k : n - width + 1 + k] * _PLACES[k]
    return np.unique(mixed(total))
