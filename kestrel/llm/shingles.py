"""Hashed words and word shingles of text batches, as NumPy arrays."""

from __future__ import annotations

import numpy as np
import pandas as pd

GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit numbers (the splitmix finalizer)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def hashed(strings: list[bytes]) -> np.ndarray:
    """A 64-bit hash of each string, the same in every process."""
    return pd.util.hash_array(np.array([*strings, b""], object)[:-1], categorize=False)


def word_hashes(texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of all texts in order, and the number of words of each."""
    lengths = np.array([len(t) for t in texts], np.int64)
    place: dict[bytes, int] = {}
    at = np.fromiter((place.setdefault(w, len(place)) for t in texts for w in t), np.int64, lengths.sum())
    return hashed(list(place))[at], lengths


def shingle_sets(texts: list[list[bytes]], width: int) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's runs of ``width`` words.

    A text with fewer words has one shingle, all its words; one without words has none.
    """
    words, lengths = word_hashes(texts)
    rolled = np.full(max(len(words) - width + 1, 0), np.uint64(width))
    for k in range(width):
        rolled = mix(rolled * GOLDEN + words[k:k + len(rolled)])
    sets, start = [], 0
    for n in lengths.tolist():
        if n >= width:
            sets.append(np.unique(rolled[start:start + n - width + 1]))
        elif n:
            short = np.array([n], np.uint64)
            for word in words[start:start + n]:
                short = mix(short * GOLDEN + word)
            sets.append(short)
        else:
            sets.append(words[:0])
        start += n
    return sets
