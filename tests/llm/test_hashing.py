import numpy as np
import pytest

from tablewash.llm.hashing import RangeHash


@pytest.mark.parametrize("size", [1024, 4096])
def test_regular_texts_have_hashes_of_their_own(size):
    """Thue-Morse sequences defeat running sums modulo a power of two."""
    text = np.array([ord("a") + (place.bit_count() & 1) for place in range(size)], np.uint8)
    whole = np.array([0]), np.array([size])
    assert RangeHash(text).ranges(*whole) != RangeHash(ord("a") + ord("b") - text).ranges(*whole)


def test_equal_ranges_have_equal_hashes_wherever_they_are():
    text = np.random.default_rng(5).integers(0, 256, 5000, np.uint8)
    text[3000:4500] = text[100:1600]
    starts = np.array([100, 3000, 101])
    first, second, other = RangeHash(text).ranges(starts, starts + 1500)
    assert first == second != other
