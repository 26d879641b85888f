"""Text quality from word vectors that random indexing gathers over the whole corpus.

Every word has a fixed sparse random vector; the sum of its neighbours' random
vectors, over all documents, becomes the word's own vector.  A document is the
pooled vectors of its words, and a small network scores it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.llm.fitting import Adam, sigmoid, with_both_labels
from storepulse.llm.labelled import described_rows
from storepulse.llm.text import Words, blocks, mixed, string_hashes, sums, texts_of, words_of

#: Words share this many rows of vectors by their hash.
ROWS = 1 << 14
SIZE = 32
#: Places of each random vector that are 1 or -1; the rest are 0.
FILLED = 2
#: Neighbours on either side that count.
REACH = 2
HIDDEN = 32
#: Steps from 0 to 1 in a vector's values; products of two fit in single precision.
STEPS = 1 << 12
#: Runs of symbols count as words of their own.
SYMBOLS = r"([^\pL\pN\s.,;:!?'\"()-]+)"


def word_rows(texts: pa.Array) -> tuple[np.ndarray, Words]:
    words = words_of(pc.replace_substring_regex(pc.ascii_lower(texts), SYMBOLS, r" \1 "))
    rows = (string_hashes(words.distinct) % np.uint64(ROWS)).astype(np.int64)
    return rows[words.codes], words


def random_vectors() -> tuple[np.ndarray, np.ndarray]:
    """Places and signs of the filled entries of each row's random vector."""
    drawn = mixed(np.arange(ROWS * FILLED)).reshape(ROWS, FILLED)
    return (drawn % np.uint64(SIZE)).astype(np.int64), np.where(drawn >> np.uint64(63), 1.0, -1.0)


def word_vectors(docs: DataFrame) -> np.ndarray:
    """Vectors of unit length for all rows of words, from the words' neighbours in every whole text of ``docs``."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places, signs = random_vectors()
        total = np.zeros(ROWS * SIZE)
        for block in blocks(batches, "text"):
            rows, words = word_rows(texts_of(block, "text"))
            owner = words.owners()
            for distance in range(1, REACH + 1):
                same = owner[distance:] == owner[:-distance]
                left, right = rows[:-distance][same], rows[distance:][same]
                for word, other in ((left, right), (right, left)):
                    for k in range(FILLED):
                        total += np.bincount(word * SIZE + places[other, k], signs[other, k], ROWS * SIZE)
        vectors = total.reshape(ROWS, SIZE)
        seen = np.flatnonzero(vectors.any(1))
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(list(vectors[seen]), pa.list_(pa.float64()))], ["row", "vector"])

    parts = docs.select("text").mapInArrow(gather, "row long, vector array<double>")
    found = parts.groupBy("row").agg(F.array(*(F.sum(F.col("vector")[i]) for i in range(SIZE))).alias("vector")).toPandas()
    vectors = np.zeros((ROWS, SIZE))
    if len(found):
        vectors[found["row"]] = np.stack(found["vector"])
    lengths = np.linalg.norm(vectors, axis=1, keepdims=True)
    # In whole steps, so that sums over a text are exact wherever it stands among others.
    return (np.round(vectors / np.where(lengths > 0, lengths, 1) * STEPS) / STEPS).astype(np.float32)


def pooled(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Each text's features: the mean of its word vectors, of their squares, and of the products of neighbours."""
    rows, words = word_rows(texts)
    found = vectors[rows]
    after = np.zeros_like(found)
    after[:-1] = found[1:]
    after[words.offsets[1:][words.counts > 0] - 1] = 0
    count = np.maximum(words.counts, 1)
    parts = [found, found * found, found * after]
    return np.stack([sums(x[:, i].astype(np.float64), words.offsets) / count for x in parts for i in range(SIZE)], 1)


@dataclass
class Network:
    """Two layers over standardised features, with a temperature that makes the scores probabilities."""

    mean: np.ndarray
    spread: np.ndarray
    layers: list[np.ndarray]
    temperature: float = 1.0

    def logits(self, features: np.ndarray) -> np.ndarray:
        first, first_shift, second, second_shift = self.layers
        return np.maximum((features - self.mean) / self.spread @ first + first_shift, 0) @ second + second_shift

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return sigmoid(self.logits(features) / self.temperature)


def fit_network(features: np.ndarray, labels: np.ndarray, steps: int = 1500, decay: float = 1e-4) -> Network:
    """Fit on four fifths of the rows, and choose the temperature on the last."""
    with_both_labels(labels)
    random = np.random.default_rng(7)
    order = random.permutation(len(labels))
    cut = len(labels) // 5
    check, learn = order[:cut], order[cut:]
    layers = [random.normal(0, 0.1, (features.shape[1], HIDDEN)), np.zeros(HIDDEN), random.normal(0, 0.1, HIDDEN), np.zeros(1)]
    network = Network(features.mean(0), features.std(0) + 1e-6, layers)
    scaled = (features - network.mean) / network.spread
    optimiser = Adam(layers, 0.003)
    for _ in range(steps):
        rows = random.choice(learn, 256)
        x, y = scaled[rows], labels[rows]
        inner = np.maximum(x @ layers[0] + layers[1], 0)
        error = (sigmoid(inner @ layers[2] + layers[3]) - y) / len(rows)
        back = np.outer(error, layers[2]) * (inner > 0)
        optimiser.step([x.T @ back + decay * layers[0], back.sum(0), inner.T @ error + decay * layers[2], error.sum(keepdims=True)])
    if cut:
        logits = network.logits(features[check])
        choices = np.geomspace(0.25, 8, 60)
        losses = [np.logaddexp(0, np.where(labels[check] == 1, -logits, logits) / t).mean() for t in choices]
        network.temperature = float(choices[int(np.argmin(losses))])
    return network


def train_quality(docs: DataFrame, labelled: DataFrame) -> tuple[np.ndarray, Network]:
    """Word vectors from all of ``docs``, and a network fitted on ``labelled`` (``doc_id``, ``text`` and ``label``, a bounded sample).

    The same rows give the same network in any order.  Without rows every text
    scores 0.5; one label alone is a ``ValueError``.
    """
    vectors = word_vectors(docs)

    rows = described_rows(labelled, lambda texts: pa.array(list(pooled(texts, vectors)), pa.list_(pa.float64())), "array<double>")
    if not rows.num_rows:
        size = 3 * SIZE
        return vectors, Network(np.zeros(size), np.ones(size), [np.zeros((size, HIDDEN)), np.zeros(HIDDEN), np.zeros(HIDDEN), np.zeros(1)])
    return vectors, fit_network(np.stack(rows["features"].to_numpy()), rows["label"].to_numpy().astype(float))


def score_quality(docs: DataFrame, vectors: np.ndarray, network: Network) -> DataFrame:
    """``doc_id`` and ``score``, the probability of good quality, for each row.

    Null and empty texts are scored as texts without words.  Repeated rows are
    scored alike, an empty table gives an empty one, and other columns are not
    read.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text"):
            scores = network.probabilities(pooled(texts_of(block, "text"), vectors))
            yield pa.RecordBatch.from_arrays([block["doc_id"], pa.array(scores)], ["doc_id", "score"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {id_type}, score double")
