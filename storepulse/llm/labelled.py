"""Labelled training texts: a bounded sample, and the split between learning and held-out rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepulse.llm.text import blocks, sparing, texts_of

Describe = Callable[[pa.Array], pa.Array]

#: Labelled documents that a classifier is fitted on, about.
SAMPLE_ROWS = 6000


def described_rows(labelled: DataFrame, describe: Describe, size: str) -> pa.Table:
    """``features`` (as ``size`` declares them) and ``label`` of all training texts, in an order that the rows alone decide.

    ``describe`` turns texts into a feature column.  Rows come ordered by
    ``doc_id``; those that repeat an id follow each other by their text.
    """

    @sparing
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text"):
            yield pa.RecordBatch.from_arrays([block["doc_id"], block["text_hash"], describe(texts_of(block, "text")), block["label"]], ["doc_id", "text_hash", "features", "label"])

    rows = labelled.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), "text", "label")
    found = rows.mapInArrow(run, f"doc_id long, text_hash long, features {size}, label int").toArrow()
    return found.sort_by([("doc_id", "ascending"), ("text_hash", "ascending"), ("label", "ascending")]).select(["features", "label"])


def held_out(doc_id: Column) -> Column:
    """A fifth of all documents, by the checksum of their ids, from which no label is learned."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def training_texts(docs: DataFrame, labels: DataFrame, label: str, rows: int = SAMPLE_ROWS) -> DataFrame:
    """``doc_id``, ``text`` and ``label`` (0 or 1) of about ``rows`` labelled documents outside the held-out part.

    Rows with a null label or id are left out; a null text counts as empty.
    The same documents are chosen each time; learners put them in the order of
    their ids, so that equal rows give equal models.
    """
    known = labels.select("doc_id", F.col(label).cast("int").alias("label")).where("label is not null and doc_id is not null")
    known = known.where(~held_out(F.col("doc_id")))
    share = min(1.0, rows / max(1, known.count()))
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < round(share * 1_000_000))
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "label")
