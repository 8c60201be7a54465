"""A table of values per distinct word, filled as new words come, so that repeated words cost one look-up."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np


class WordTable(dict):
    """Maps a word to its row in one flat array of numbers.

    `compute` gets the words that are new and returns their numbers, joined, with one length per word. The table
    starts afresh when it holds more than `most` words, or more than `most_held` characters and numbers. That bounds its
    memory whatever the vocabulary, also for texts without spaces, whose words are whole sentences.
    """

    def __init__(self, compute: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], most: int = 200_000, most_held: int = 8_000_000):
        super().__init__()
        self.compute, self.most, self.most_held, self.new = compute, most, most_held, []
        self._reset()

    def _reset(self) -> None:
        self.clear()
        self.new, self.held = [], 0
        self.flat, self.lengths, self.starts = (np.empty(0, dtype=np.int64) for _ in range(3))

    def __missing__(self, word: str) -> int:
        row = self[word] = len(self)
        self.new.append(word)
        return row

    def rows(self, words: list[str]) -> np.ndarray:
        """The row of each word."""
        if len(self) > self.most or self.held > self.most_held:
            self._reset()
        out = np.fromiter(map(self.__getitem__, words), dtype=np.int64, count=len(words))
        if self.new:
            flat, lengths = self.compute(self.new)
            self.held += len(flat) + sum(map(len, self.new))
            starts = len(self.flat) + np.cumsum(lengths) - lengths
            self.flat, self.lengths, self.starts = (np.concatenate(x) for x in ((self.flat, flat), (self.lengths, lengths), (self.starts, starts)))
            self.new = []
        return out

    def gather(self, rows: np.ndarray) -> np.ndarray:
        """The numbers of these rows, one after the other."""
        return take_runs(self.flat, self.starts[rows], self.lengths[rows])


def take_runs(flat: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Joins the runs of `flat` that begin at `starts`."""
    before = np.cumsum(lengths) - lengths
    return flat[np.repeat(starts - before, lengths) + np.arange(int(lengths.sum()))]
