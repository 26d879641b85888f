"""Toxic texts, found by their most insulting word.

A support vector machine with the gapped string kernel tells insults from
other words, so spellings with inserted characters are found too.  Labels
belong to whole texts: in turn, each toxic training text names the word that
speaks most for its label, and the machine is fitted on these words.  A few
landmark words stand for the kernel's whole feature space.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from storepulse.llm.fitting import Adam, calibrated, sigmoid, with_both_labels
from storepulse.llm.labelled import described_rows
from storepulse.llm.string_kernel import BUCKETS, Subsequences
from storepulse.llm.text import blocks, sparing, texts_of, words_of

LANDMARKS = 320
#: Words of clean texts that each fit learns from.
CLEAN_WORDS = 8_000
FITS = 5
CLEAN_WEIGHT = 5.0
#: Words that are valued at once.
PORTION = 10_000
#: At least so many single letters in a row are read as one word with spaces put in.
SPACED = 4


def words_by_text(texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Distinct words in lower case, the words of all texts as places among them, and the text that each belongs to."""
    words = words_of(pc.utf8_lower(texts))
    distinct, codes, owner = words.distinct.to_pylist(), words.codes.astype(np.int64), words.owners()
    single = pc.utf8_length(words.distinct).to_numpy(zero_copy_only=False)[codes] == 1
    edges = np.flatnonzero(np.diff(np.r_[0, single, 0]) | np.r_[0, owner[1:] != owner[:-1], 0][: len(owner) + 1]) if len(codes) else codes
    joined, owners = [], []
    for a, b in zip(edges, edges[1:]):
        if b - a >= SPACED and single[a]:
            joined.append("".join(distinct[x] for x in codes[a:b]))
            owners.append(owner[a])
    places = np.arange(len(joined)) + len(distinct)
    return distinct + joined, np.r_[codes, places], np.r_[owner, np.array(owners, np.int64)]


def greatest(values: np.ndarray, owner: np.ndarray, texts: int, empty: float) -> np.ndarray:
    found = np.full(texts, -np.inf)
    np.maximum.at(found, owner, values)
    return np.where(np.isfinite(found), found, empty)


@dataclass
class InsultModel:
    """The machine's weights over hashed subsequences, and the calibration of a text's greatest value."""

    weights: np.ndarray
    bias: float = 0.0
    slope: float = 1.0
    shift: float = 0.0

    def values(self, words: list[str]) -> np.ndarray:
        """Each word's distance from the border in margins; beyond one margin all words count alike."""
        parts = [Subsequences(words[i : i + PORTION]).products(self.weights) for i in range(0, len(words), PORTION)]
        return np.clip(np.concatenate([np.zeros(0), *parts]) + self.bias, -1, 1)

    def greatest(self, texts: pa.Array) -> np.ndarray:
        words, places, owner = words_by_text(texts)
        return greatest(self.values(words)[places], owner, len(texts), empty=-1.0)

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        return sigmoid(self.greatest(texts) * self.slope + self.shift)


def with_insertions(words: list[str], random: np.random.Generator) -> list[str]:
    """The words with a mark or letter put between their characters, at one place or at all."""
    marks = list(".-*_ax1")
    changed = []
    for word in words:
        mark, at = random.choice(marks), int(random.integers(1, max(2, len(word))))
        changed += [word[:at] + mark + word[at:], random.choice(marks[:4]).join(word)]
    return changed


def fit_machine(insults: dict[str, float], others: dict[str, float], landmarks: list[str]) -> InsultModel:
    """A support vector machine in the space that the landmarks span, fitted on weighted words."""
    table = Subsequences(landmarks).table()
    values, vectors = np.linalg.eigh(Subsequences(landmarks).products(table))
    kept = values > 1e-4 * values[-1]
    axes = vectors[:, kept] / np.sqrt(values[kept])
    words = [*insults, *others]
    x = np.concatenate([Subsequences(words[i : i + 1000]).products(table) @ axes for i in range(0, len(words), 1000)])
    y = np.r_[np.ones(len(insults)), -np.ones(len(others))]
    toxic, clean = np.array([*insults.values()]), np.array([*others.values()])
    # A text has hundreds of words, any of which could condemn it by mistake.
    share = np.r_[toxic / toxic.sum(), CLEAN_WEIGHT * clean / clean.sum()]
    weights, shift = np.zeros(x.shape[1]), np.zeros(1)
    optimiser = Adam([weights, shift], 0.05)
    for _ in range(500):
        # Squared hinge loss: only words inside the margin pull.
        lack = np.maximum(1 - y * (x @ weights + shift), 0) * share * -2 * y
        optimiser.step([x.T @ lack + 1e-4 * weights, lack.sum(keepdims=True)])
    return InsultModel(table @ (axes @ weights).astype(np.float32), float(shift[0]))


@dataclass
class WordSets:
    """The distinct words of many texts: their places in ``words``, which are in alphabetical order."""

    words: list[str]
    places: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, lists: pa.ChunkedArray) -> WordSets:
        flat = pc.list_flatten(lists).combine_chunks()
        distinct = pc.unique(flat)
        distinct = distinct.take(pc.sort_indices(distinct))
        lengths = pc.list_value_length(lists).to_numpy()
        return cls(distinct.to_pylist(), pc.index_in(flat, distinct).to_numpy(zero_copy_only=False).astype(np.int64), np.r_[0, np.cumsum(lengths)])

    def counts(self, texts: np.ndarray) -> np.ndarray:
        """In how many of the marked texts each word is."""
        return np.bincount(self.places[np.repeat(texts, np.diff(self.offsets))], minlength=len(self.words))

    def most(self, values: np.ndarray, texts: np.ndarray) -> np.ndarray:
        """The word of the greatest value in each marked text that has words; the first of equal ones."""
        owner = np.repeat(np.arange(len(texts)), np.diff(self.offsets))
        held = texts[owner]
        owner, places = owner[held], self.places[held]
        order = np.lexsort((places, -values[places], owner))
        return places[order][np.r_[True, np.diff(owner[order]) > 0]] if len(order) else places


def commonest(counts: np.ndarray, most: int) -> np.ndarray:
    """Places of the ``most`` greatest counts above 0, the first of equal ones before the others."""
    order = np.argsort(-counts, kind="stable")[:most]
    return order[counts[order] > 0]


def fit_insults(texts: WordSets, labels: np.ndarray) -> InsultModel:
    """Fit on texts given by their distinct words, with label 1 for toxic ones."""
    with_both_labels(labels)
    random = np.random.default_rng(3)
    toxic = labels == 1
    held, clean = texts.counts(toxic), texts.counts(~toxic)
    expected = (held + clean) * toxic.mean()
    worth = (held - expected) / np.sqrt(expected + 1)
    clean_places = np.flatnonzero(clean)
    common = near = commonest(clean, LANDMARKS // 4)
    weight = np.zeros(len(texts.words))
    chosen = np.r_[common, random.permutation(clean_places)[:CLEAN_WORDS]]
    weight[chosen] = np.sqrt(clean[chosen])

    def named(places: np.ndarray) -> list[str]:
        return [texts.words[i] for i in places]

    model = InsultModel(np.zeros(BUCKETS))
    for _ in range(FITS):
        insults = named(commonest(np.bincount(texts.most(worth, toxic), minlength=len(worth)), 2000))
        landmarks = list(dict.fromkeys([*insults[: LANDMARKS // 2], *named(near), *named(common)]))
        changed = dict.fromkeys(with_insertions(insults, random), 0.1)
        others = np.flatnonzero(weight)
        model = fit_machine(changed | dict.fromkeys(insults, 1.0), dict(zip(named(others), weight[others])), landmarks)
        worth = model.values(texts.words)
        # Clean words that come near to insults weigh more in the next fit.
        near = clean_places[np.argsort(-worth[clean_places], kind="stable")[: LANDMARKS // 4]]
        close = clean_places[worth[clean_places] > -0.2]
        weight[close] += 4 * np.sqrt(clean[close])
    owner = np.repeat(np.arange(len(labels)), np.diff(texts.offsets))
    model.slope, model.shift = calibrated(greatest(worth[texts.places], owner, len(labels), empty=-1.0), labels, even=True)
    return model


def distinct_words(texts: pa.Array) -> pa.Array:
    """Each text's distinct words in lower case."""
    words, places, owner = words_by_text(texts)
    pairs = np.unique(owner * max(1, len(words)) + places)
    cuts = np.searchsorted(pairs, np.arange(len(texts) + 1) * max(1, len(words)))
    return pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(words, pa.string()).take(pa.array(pairs % max(1, len(words)))))


def train_toxicity(labelled: DataFrame) -> InsultModel:
    """Fit on ``labelled`` (``doc_id``, ``text`` and ``label``, 1 for toxic), a bounded sample.

    The same rows give the same model in any order.  A null text has no words.
    Without rows no text counts as toxic; one label alone is a ``ValueError``.
    """
    rows = described_rows(labelled, distinct_words, "array<string>")
    if not rows.num_rows:
        return InsultModel(np.zeros(BUCKETS), bias=-1.0)
    return fit_insults(WordSets.of(rows["features"]), rows["label"].to_numpy())


def score_toxicity(docs: DataFrame, model: InsultModel) -> DataFrame:
    """``doc_id`` and ``score``, the probability that the whole text is toxic, for each row.

    Null and empty texts get the score of a text without any insult.  Repeated
    rows are scored alike, an empty table gives an empty one, and other columns
    are not read.
    """

    @sparing
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text"):
            yield pa.RecordBatch.from_arrays([block["doc_id"], pa.array(model.probabilities(texts_of(block, "text")))], ["doc_id", "score"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {id_type}, score double")


def drop_toxic(docs: DataFrame, model: InsultModel, least: float = 0.5) -> DataFrame:
    """``docs`` without the rows whose text scores ``least`` or more; all columns stay, whatever their names.

    Null and empty texts stay, as they hold no insult.
    """

    @sparing
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text"):
            yield block.filter(pa.array(model.probabilities(texts_of(block, "text")) < least))

    return docs.mapInArrow(keep, docs.schema)
