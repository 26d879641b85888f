"""Stretches of words that repeat with a period, such as menus, tables and looping generated text.

A run of period ``p`` holds two equal words ``p`` apart at one place at least
of any grid that is fine enough for its length, so the candidates of all
periods together grow as ``n log n``.  A grammar over the words then tells
exactly how far the words around a candidate repeat.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from storepulse.llm.recompression import Grammar
from storepulse.llm.text import Words, blocks, texts_of, words_of

#: A run repeats its period at least so often, and has at least so many words.
LEAST_EXPONENT = 4
LEAST_WORDS = 6
#: Places that are compared at once.
CANDIDATES = 1 << 21


def grid(counts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Candidates as text, period and place in the text, some at a time.

    A run of period ``p`` starts at least ``LEAST_EXPONENT - 1`` periods before
    its last word with a partner, so places that far apart meet every run.
    """
    longest = counts // LEAST_EXPONENT
    order = np.argsort(-longest, kind="stable")
    sizes = longest[order]
    period = 1
    while period <= sizes.max(initial=0):
        texts, periods, held = [], [], 0
        while period <= sizes[0] and held < CANDIDATES:
            own = order[: np.searchsorted(-sizes, -period, side="right")]
            texts.append(own)
            periods.append(np.full(len(own), period))
            held += int(counts[own].sum()) // period
            period += 1
        text, periods = np.concatenate(texts), np.concatenate(periods)
        stride = periods * (LEAST_EXPONENT - 1)
        # The last word with a partner is the one a period before the end.
        points = (counts[text] - periods - 1) // stride + 1
        place = np.arange(points.sum()) - np.repeat(np.cumsum(points) - points, points)
        yield np.repeat(text, points), np.repeat(periods, points), place * np.repeat(stride, points)


def runs_of(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All runs as text, start, length and period, in this order."""
    grammar = None
    found = [np.zeros((0, 4), np.int64)]
    for text, period, place in grid(words.counts):
        at = words.offsets[text] + place
        equal = words.codes[at] == words.codes[at + period]
        text, period, place = text[equal], period[equal], place[equal]
        if not len(text):
            continue
        grammar = grammar or Grammar(words.codes, words.offsets)
        at = grammar.first[text] + place
        after = grammar.extension(at, at + period, forward=True)
        before = grammar.extension(at - 1, at + period - 1, forward=False)
        length = before + after + period
        long = length >= np.maximum(LEAST_WORDS, LEAST_EXPONENT * period)
        found.append(np.stack([text, place - before, length, period], 1)[long])
    rows = np.concatenate(found)
    # A run's multiple periods give the same stretch again; the least one counts.
    rows = rows[np.lexsort(rows.T[::-1])]
    fresh = np.ones(len(rows), bool)
    fresh[1:] = (rows[1:, :3] != rows[:-1, :3]).any(1)
    rows = rows[fresh]
    return tuple(rows[np.lexsort((rows[:, 3], rows[:, 1], rows[:, 0]))].T)


def repeated(words: Words, text: np.ndarray, start: np.ndarray, length: np.ndarray, period: np.ndarray) -> np.ndarray:
    """Marks the words that lie in a run after its first period."""
    edges = np.zeros(len(words.codes) + 1, np.int64)
    np.add.at(edges, words.offsets[text] + start + period, 1)
    np.subtract.at(edges, words.offsets[text] + start + length, 1)
    return np.cumsum(edges[:-1]) > 0


def find_runs(docs: DataFrame) -> DataFrame:
    """Each row's ``doc_id``, its ``runs`` (``start``, ``length``, ``period`` in words) and ``collapsed`` text.

    Words are runs of characters without white space, numbered from 0.  A run
    is a stretch with a smallest period of which it holds four or more, and
    six words at least, that no neighbouring word continues.  Runs are ordered
    by start, then period; they may overlap.  ``collapsed`` joins by one space
    the words that remain when every run keeps its first period only.

    A null, empty or blank text has no runs and an empty ``collapsed``.
    Repeated rows are treated alike; other columns are not read.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text"):
            words = words_of(texts_of(block, "text"))
            text, start, length, period = runs_of(words)
            kept = ~repeated(words, text, start, length, period)
            ends = np.r_[0, np.cumsum(kept)][words.offsets]
            cuts = np.searchsorted(text, np.arange(len(block) + 1))
            runs = pa.StructArray.from_arrays([pa.array(x) for x in (start, length, period)], ["start", "length", "period"])
            left = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), words.distinct.take(pa.array(words.codes[kept])).cast(pa.string()))
            yield pa.RecordBatch.from_arrays(
                [block["doc_id"], pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), runs), pc.binary_join(left, " ")],
                ["doc_id", "runs", "collapsed"],
            )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(find, f"doc_id {id_type}, runs array<struct<start:long,length:long,period:long>>, collapsed string")
