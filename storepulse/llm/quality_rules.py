"""Quality rules: plain counts with fixed limits, and a calibrated score of hashed word and character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from storepulse.llm.fitting import Adam, calibrated, sigmoid, with_both_labels
from storepulse.llm.labelled import described_rows
from storepulse.llm.text import Words, blocks, flat_bytes, mixed, string_hashes, sums, texts_of, words_of

#: Buckets for words and pairs of words, and as many again for runs of three bytes.
BUCKETS = 1 << 11
SYMBOLS = b"#*$%&|<>"
#: Repetition is counted in windows of so many words.
WINDOW = 8
LEAST_WORDS = 20
MOST_REPEATED_PERCENT = 30
LEAST_SCORE = 0.4


def ngram_buckets(texts: pa.Array, words: Words) -> list[tuple[np.ndarray, np.ndarray]]:
    """Buckets of all n-grams, with the offsets of each text's: single words, pairs of words, and bytes by threes."""
    hashes = string_hashes(words.distinct)[words.codes]
    pairs = hashes.copy()
    pairs[:-1] ^= mixed(hashes[1:])
    # A text's last word has no partner, and its last bytes have none from the next text.
    last = words.offsets[1:][words.counts > 0] - 1
    pairs[last] = hashes[last]
    raw, offsets = flat_bytes(texts)
    threes = np.zeros(len(raw), np.uint32)
    for place in range(3):
        threes[: max(0, len(raw) - place)] |= raw[place:].astype(np.uint32) << np.uint32(8 * place)
    lengths = np.diff(offsets)
    for place in (1, 2):
        threes[offsets[1:][lengths >= place] - place] &= np.uint32((1 << 8 * place) - 1)
    threes *= np.uint32(2654435761)
    return [
        ((hashes % np.uint64(BUCKETS)).astype(np.int64), words.offsets),
        ((mixed(pairs) % np.uint64(BUCKETS)).astype(np.int64), words.offsets),
        ((threes >> np.uint32(21)).astype(np.int64) + BUCKETS, offsets),
    ]


def shares(texts: pa.Array) -> np.ndarray:
    """For each text, the share of its n-grams of each kind that falls in each bucket."""
    found = np.zeros((len(texts), 2 * BUCKETS), np.float32)
    for buckets, offsets in ngram_buckets(texts, words_of(texts)):
        counts = np.diff(offsets)
        owner = np.repeat(np.arange(len(texts)), counts)
        held = np.bincount(owner * 2 * BUCKETS + buckets, minlength=found.size).reshape(found.shape)
        found += held / np.maximum(counts, 1)[:, None]
    return found


@dataclass
class NgramScore:
    """Logistic regression over n-gram shares."""

    weights: np.ndarray
    slope: float
    shift: float

    def of(self, texts: pa.Array, words: Words) -> np.ndarray:
        total = np.zeros(len(texts))
        for buckets, offsets in ngram_buckets(texts, words):
            total += sums(self.weights[buckets], offsets) / np.maximum(np.diff(offsets), 1)
        return sigmoid(total * self.slope + self.shift)


def fit_ngrams(features: np.ndarray, labels: np.ndarray, steps: int = 300, decay: float = 1e-5) -> NgramScore:
    """Fit on four fifths of the rows and calibrate the probabilities on the last."""
    with_both_labels(labels)
    order = np.random.default_rng(5).permutation(len(labels))
    check, learn = order[: len(order) // 5], order[len(order) // 5 :]
    scale = np.sqrt((features[learn] ** 2).mean(0)) + 1e-4
    x, y = features[learn] / scale, labels[learn].astype(np.float32)
    weights, shift = np.zeros(x.shape[1], np.float32), np.zeros(1, np.float32)
    optimiser = Adam([weights, shift], 0.02)
    for _ in range(steps):
        error = (sigmoid(x @ weights + shift) - y) / len(y)
        optimiser.step([x.T @ error + decay * weights, error.sum(keepdims=True)])
    weights = (weights / scale).astype(np.float64)
    rows = check if len(np.unique(labels[check])) == 2 else order
    slope, shift = calibrated(features[rows] @ weights + float(shift[0]), labels[rows])
    return NgramScore(weights, slope, shift)


def train_rules(labelled: DataFrame) -> NgramScore:
    """Fit the n-gram score on ``labelled`` (``doc_id``, ``text`` and ``label``, 1 for good quality), a bounded sample.

    The same rows give the same score in any order.  Without rows every text
    scores 0.5; one label alone is a ``ValueError``.
    """
    rows = described_rows(labelled, lambda texts: pa.array([x.tobytes() for x in shares(texts).astype(np.float16)], pa.binary()), "binary")
    if not rows.num_rows:
        return NgramScore(np.zeros(2 * BUCKETS), 1.0, 0.0)
    features = np.frombuffer(b"".join(rows["features"].to_pylist()), np.float16).reshape(rows.num_rows, -1).astype(np.float32)
    return fit_ngrams(features, rows["label"].to_numpy().astype(float))


def repeated_lines(texts: pa.Array) -> np.ndarray:
    """Lines that have a word and equal an earlier line of their text."""
    lists = pc.split_pattern(texts, "\n")
    lines = lists.flatten()
    owner = np.repeat(np.arange(len(texts)), np.diff(lists.offsets.to_numpy()))
    full = pc.binary_length(pc.ascii_trim_whitespace(lines)).to_numpy(zero_copy_only=False) > 0
    codes = lines.dictionary_encode().indices.to_numpy(zero_copy_only=False).astype(np.int64)[full]
    owner = owner[full]
    distinct = np.unique(owner * (len(lines) + 1) + codes) // (len(lines) + 1)
    return np.bincount(owner, minlength=len(texts)) - np.bincount(distinct, minlength=len(texts))


def repeated_words(words: Words) -> np.ndarray:
    """Words inside windows of ``WINDOW`` words that occur in their text at least twice."""
    owner = words.owners()
    starts = np.flatnonzero(np.arange(len(owner)) + WINDOW <= words.offsets[1:][owner]) if len(owner) else owner
    hashes = mixed(words.codes)
    total = mixed(owner[starts])
    for place in range(WINDOW):
        total = mixed(total + hashes[starts + place]) if place % 4 == 3 else total * np.uint64(0x9E3779B97F4A7C15) + hashes[starts + place]
    order = np.argsort(total)
    same = total[order][1:] == total[order][:-1]
    twice = np.zeros(len(starts), bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    edges = np.zeros(len(owner) + 1, np.int64)
    edges[starts[twice]] += 1
    np.subtract.at(edges, starts[twice] + WINDOW, 1)
    return sums((np.cumsum(edges[:-1]) > 0).astype(np.int64), words.offsets)


def judge_quality(docs: DataFrame, model: NgramScore, least: float = LEAST_SCORE) -> DataFrame:
    """Counts, ``score`` and verdict of each row's whole text.

    Words are runs of characters without white space.  ``base_failed`` marks
    texts of fewer than 20 words and those with over 30 % of their words in
    repeated windows; ``kept`` texts pass that and score at least ``least``.
    A null or empty text has no words and fails.  Repeated rows are judged
    alike, an empty table gives an empty one, and other columns are not read.
    """

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        symbol = np.isin(np.arange(256), list(SYMBOLS)).astype(np.int64)
        for block in blocks(batches, "text"):
            texts = texts_of(block, "text")
            words = words_of(texts)
            raw, offsets = flat_bytes(texts)
            lengths = pc.utf8_length(words.distinct).to_numpy(zero_copy_only=False).astype(np.int64)
            count, repeated = words.counts, repeated_words(words)
            failed = (count < LEAST_WORDS) | (100 * repeated > MOST_REPEATED_PERCENT * count)
            score = model.of(texts, words)
            columns = {
                "doc_id": block["doc_id"],
                "n_words": count,
                "word_chars": sums(lengths[words.codes], words.offsets),
                "n_symbols": sums(symbol[raw], offsets),
                "n_dup_lines": repeated_lines(texts),
                "n_repeat_words": repeated,
                "base_failed": failed,
                "kept": ~failed & (score >= least),
                "score": score,
            }
            yield pa.RecordBatch.from_pydict({k: v if isinstance(v, pa.Array) else pa.array(v) for k, v in columns.items()})

    counts = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(judge, f"doc_id {id_type}, {counts}, base_failed boolean, kept boolean, score double")
