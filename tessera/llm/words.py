"""Words of a text as hashes, for operators that compare word sequences in NumPy."""

from __future__ import annotations

import numpy as np
from pandas.util import hash_array

_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def encoded(text: str | None) -> bytes:
    """UTF-8 bytes of a text; null is empty."""
    return (text or "").encode("utf-8", "surrogatepass")


def word_hashes(text: str | None, fold_case: bool = True) -> np.ndarray:
    """A 64-bit hash per word, in order.  ``bytes`` splits on, and lowers, ASCII characters alone."""
    data = encoded(text)
    words = (data.lower() if fold_case else data).split()
    if not words:
        return np.empty(0, np.uint64)
    return hash_array(np.array(words, dtype=object), categorize=False)


def shingle_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """A hash per run of ``n`` words; one for the whole sequence if it is shorter, none if it is empty."""
    width = min(n, len(words))
    if not width:
        return words
    mixed = np.full(len(words) - width + 1, np.uint64(width))
    for i in range(width):
        mixed = (mixed ^ words[i:len(words) - width + 1 + i]) * _FACTOR
        mixed ^= mixed >> np.uint64(29)
    return mixed
