"""Arrow and numpy helpers that treat many texts as flat arrays."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 4 << 20

Run = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def sparing(run: Run) -> Run:
    """``run``, giving memory that is no longer used back to the machine when a task's batches end.

    Spark's Python workers wait for further tasks, and Arrow and the C library
    would keep the size of several batches in each, beside the memory of Spark
    itself.
    """

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        try:
            yield from run(batches)
        finally:
            pa.default_memory_pool().release_unused()
            # Only GNU's C library has this; its heap holds lists, arrays and what the tokenizers use.
            trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
            if trim:
                trim(0)

    return task


def blocks(batches: Iterable[pa.RecordBatch], column: str, size: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows with about ``size`` bytes of text, so that arrays made from them stay small.

    A text longer than ``size`` forms a run of its own and stays whole.
    """
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        at = np.cumsum(lengths) // size
        cuts = np.flatnonzero(np.diff(at)) + 1
        for start, end in zip([0, *cuts], [*cuts, len(batch)]):
            if end > start:
                yield batch.slice(start, end - start)


def texts_of(batch: pa.RecordBatch, column: str) -> pa.Array:
    """The column's texts; null counts as empty.

    They are copied to buffers of their own, as some string functions misread
    those of a slice.
    """
    return pc.fill_null(batch[column].cast(pa.large_string()).take(pa.array(np.arange(len(batch)))), "")


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of the splitmix64 generator)."""
    x = x.astype(np.uint64, copy=True)
    x += np.uint64(0x9E3779B97F4A7C15)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def flat_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All UTF-8 bytes of a large_string array, and the offsets of its strings in them."""
    offsets = np.frombuffer(strings.buffers()[1], np.int64)[strings.offset : strings.offset + len(strings) + 1]
    data = strings.buffers()[2]
    raw = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data is not None else np.zeros(0, np.uint8)
    return raw, offsets - offsets[0]


def sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of each run ``values[offsets[i]:offsets[i + 1]]``; 0 for an empty run."""
    total = np.zeros(len(values) + 1, values.dtype)
    np.cumsum(values, out=total[1:])
    return total[offsets[1:]] - total[offsets[:-1]]


def string_hashes(strings: pa.Array) -> np.ndarray:
    """A 64-bit hash of each string that is the same on every machine.

    Each byte at each place has a random value of its own; a string's hash is
    their sum, spread once more with the length.
    """
    raw, offsets = flat_bytes(strings)
    lengths = np.diff(offsets)
    place = np.arange(len(raw), dtype=np.int64) - np.repeat(offsets[:-1], lengths)
    return mixed(sums(mixed(place * 256 + raw), offsets) ^ lengths.astype(np.uint64))


@dataclass
class Words:
    """The words of many texts in one flat array of codes."""

    codes: np.ndarray
    #: Where each text's words start in ``codes``; one more entry than texts.
    offsets: np.ndarray
    #: The distinct words, by code.
    distinct: pa.Array

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts)


def words_of(texts: pa.Array) -> Words:
    """Words are runs of characters other than the space and the controls U+0009 to U+000D."""
    lists = pc.ascii_split_whitespace(texts)
    flat = lists.flatten()
    full = pc.binary_length(flat).to_numpy(zero_copy_only=False) > 0
    ends = np.concatenate([[0], np.cumsum(full)])
    offsets = lists.offsets.to_numpy().astype(np.int64)
    encoded = flat.filter(pa.array(full)).dictionary_encode()
    return Words(encoded.indices.to_numpy(zero_copy_only=False), ends[offsets - offsets[0]], encoded.dictionary)
