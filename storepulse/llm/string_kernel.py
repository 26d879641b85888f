"""A string kernel over subsequences of three characters, with gaps.

Two words are alike when they share many such subsequences; every character
skipped weakens one.  Inserted characters therefore change a word's likeness
only a little.  The kernel is a product of feature vectors, which are hashed.
"""

from __future__ import annotations

import numpy as np

from storepulse.llm.text import mixed

BUCKETS = 1 << 16
#: Characters from a subsequence's first to its last, at most.
SPAN = 5
DECAY = 0.6
#: Distances to the second character, and from there to the third.
STEPS = [(a, b) for a in range(1, SPAN) for b in range(1, SPAN + 1 - a)]
#: Stands before and after each word, so that beginnings and ends count as characters of their own.
EDGE = "\n"


class Subsequences:
    """The weighted subsequences of many words, as flat arrays of one row for each pair of distances."""

    def __init__(self, words: list[str]):
        characters = np.frombuffer((EDGE + EDGE.join(words) + EDGE).encode("utf-32-le", "replace"), np.uint32)
        starts = np.flatnonzero(characters == ord(EDGE))
        self.offsets = starts
        self.characters = characters.astype(np.uint64)
        self.ends = np.repeat(starts[1:], np.diff(starts))
        #: Depends on a word's length alone, and keeps the kernel of long words in the range of short ones.
        lengths = np.arange(int(np.diff(starts).max(initial=1)) + 1)
        norms = np.sqrt(sum(np.maximum(lengths + 1 - a - b, 0) * DECAY ** (2 * (a + b - 2)) for a, b in STEPS))
        self.norms = np.maximum(norms, 1.0)[np.diff(starts)]

    def rows(self):
        """Weight, first places and buckets of the subsequences at each pair of distances."""
        places = np.arange(len(self.ends))
        for a, b in STEPS:
            held = places[places + a + b <= self.ends]
            key = self.characters[held] | self.characters[held + a] << np.uint64(21) | self.characters[held + a + b] << np.uint64(42)
            yield DECAY ** (a + b - 2), held, (mixed(key) % np.uint64(BUCKETS)).astype(np.int64)

    def products(self, table: np.ndarray) -> np.ndarray:
        """Products of each word's normalised features with a vector of ``BUCKETS`` values, or with each column of a matrix."""
        total = np.zeros((len(self.characters), *table.shape[1:]), table.dtype)
        for weight, held, buckets in self.rows():
            total[held] += table.dtype.type(weight) * table[buckets]
        return (np.add.reduceat(total, self.offsets[:-1]).T / self.norms).T

    def table(self) -> np.ndarray:
        """Normalised features of few words: a row for each of the ``BUCKETS`` values and a column for each word."""
        owner = np.repeat(np.arange(len(self.norms)), np.diff(self.offsets))
        found = np.zeros((BUCKETS, len(self.norms)), np.float32)
        for weight, held, buckets in self.rows():
            np.add.at(found, (buckets, owner[held]), weight)
        found /= self.norms.astype(np.float32)
        return found
