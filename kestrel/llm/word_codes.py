"""Token ids of distinct words, worked out once and looked up for every occurrence."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from itertools import chain

import numpy as np

KEPT_BYTES = 24 << 20  # of the words that stay, with what Python needs for each
WORD_BYTES = 160


class WordCodes:
    """Ids of words, end to end in one array.

    Words met early stay, as frequent ones come early, until they fill
    ``KEPT_BYTES``. Later ones are forgotten when the next lot of words is added,
    so memory is bounded however many words a corpus has.
    """

    def __init__(self, encode: Callable[[list[str]], dict[str, list[int]]]) -> None:
        self.encode = encode
        self.place: dict[str, int] = {}
        self.pool, self.ends = np.array([], np.int32), np.array([0])
        self.room = KEPT_BYTES
        self.passing: list[str] = []

    def add(self, words: Iterable[str]) -> None:
        """Make the ids of all these words known until the next call."""
        for word in self.passing:
            del self.place[word]
        self.ends = self.ends[:len(self.place) + 1]
        self.pool = self.pool[:self.ends[-1]]
        new = self.encode([w for w in words if w not in self.place])
        self.place.update(zip(new, range(len(self.place), len(self.place) + len(new)), strict=True))
        ends = np.cumsum(np.fromiter(map(len, new.values()), np.int64, len(new)))
        self.pool = np.concatenate([self.pool, np.fromiter(chain.from_iterable(new.values()), np.int32)])
        self.ends = np.concatenate([self.ends, self.ends[-1] + ends])
        size = sum(map(len, new)) + WORD_BYTES * len(new)
        self.passing = [] if size <= self.room else list(new)
        self.room -= 0 if self.passing else size

    def ids(self, words: Iterable[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the words in turn, and where those of each word end."""
        at = np.fromiter(map(self.place.__getitem__, words), np.int64)
        runs = self.ends[at + 1] - self.ends[at]
        ends = np.cumsum(runs)
        return self.pool[np.repeat(self.ends[at + 1] - ends, runs) + np.arange(runs.sum())], np.r_[0, ends]
