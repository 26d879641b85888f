"""Word shingles of many texts as sorted 64-bit hashes, and parity sketches of them."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from storepulse.llm.text import mixed, string_hashes, sums, words_of

#: Odd factors that tell a word's place in a shingle.
PLACES = mixed(np.arange(64)) | np.uint64(1)


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's set of distinct shingles of ``width`` words, as ascending hashes in one array, and the sets' offsets.

    A-Z count as lower case.  A text with fewer words is one shingle as a
    whole, and a text without words has an empty set.
    """
    words = words_of(pc.ascii_lower(texts))
    hashes = string_hashes(words.distinct)[words.codes]
    counts = words.counts
    # Words past a short text's end count as zero, so one formula serves all texts.
    shingles = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    owner = np.repeat(np.arange(len(counts)), shingles)
    start = np.arange(shingles.sum()) - np.repeat(np.cumsum(shingles) - shingles, shingles) + words.offsets[owner]
    end = words.offsets[owner + 1]
    padded = np.concatenate([hashes, np.zeros(width, np.uint64)])
    total = np.zeros(len(start), np.uint64)
    for place in range(width):
        at = start + place
        total += np.where(at < end, padded[at], np.uint64(0)) * PLACES[place]
    total = mixed(total)
    order = np.lexsort((total, owner))
    total, owner = total[order], owner[order]
    fresh = np.ones(len(total), bool)
    fresh[1:] = (total[1:] != total[:-1]) | (owner[1:] != owner[:-1])
    sizes = np.bincount(owner[fresh], minlength=len(counts))
    return total[fresh], np.concatenate([[0], np.cumsum(sizes)])


def set_signatures(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Two 64-bit values for each set; equal sets have equal values."""
    return np.stack([sums(shingles, offsets), sums(mixed(shingles ^ np.uint64(0x5BD1E995)), offsets)], 1)


def sketches(shingles: np.ndarray, offsets: np.ndarray, bits: int) -> np.ndarray:
    """A row of ``bits`` parities for each set, packed in bytes: every shingle turns over one bit.

    Two sketches differ in no more bits than their sets differ in shingles.
    """
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    odd = np.bincount(owner * bits + (shingles % np.uint64(bits)).astype(np.int64), minlength=(len(offsets) - 1) * bits) & 1
    return np.packbits(odd.astype(np.uint8).reshape(-1, bits), axis=1)
