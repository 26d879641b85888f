"""Packing token pieces of documents into as few training sequences as possible.

Only the histogram of lengths reaches the driver, at most one entry for each
length up to the capacity.  It decides which lengths share a sequence; the
pieces of one length are interchangeable, so each takes the place that its
rank among them names.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from storepulse.llm.configurations import pack_histogram
from storepulse.llm.encoding import text_encoder
from storepulse.llm.text import blocks, sparing

#: Pieces of one length are ranked in groups of about this many.
GROUP_ROWS = 4096


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int) -> DataFrame:
    """Encode whole texts and cut those over ``capacity`` tokens: ``doc_id``, ``piece``, ``start``, ``length``, ``ids``.

    ``end_id`` closes each document; a null or empty text has that token
    alone.  Every piece but a document's first is full.  ``ids`` holds
    little-endian unsigned 32-bit integers.  Other columns are not read.
    """

    @sparing
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer)
        end = np.array([end_id], "<u4").tobytes()
        for block in blocks(batches, "text"):
            rows: list[tuple[int, int, int, int, bytes]] = []
            for row, ids in enumerate(encoder.encode_all(block, "text")):
                ids += end
                total = len(ids) // 4
                first = (total - 1) % capacity + 1
                cuts = [0, *range(first, total + 1, capacity)]
                rows += [(row, piece, a, b - a, ids[a * 4 : b * 4]) for piece, (a, b) in enumerate(zip(cuts, cuts[1:]))]
            owner, piece, start, length, ids = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [block["doc_id"].take(pa.array(owner)), pa.array(piece, pa.int32()), pa.array(start), pa.array(length), pa.array(ids, pa.binary())],
                ["doc_id", "piece", "start", "length", "ids"],
            )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {id_type}, piece int, start long, length long, ids binary")


class Places:
    """Sequence and offset of each piece, by its length and its rank among the pieces of that length."""

    def __init__(self, lengths: np.ndarray, counts: np.ndarray, capacity: int):
        slots = []
        sequences = 0
        for contents, bins in pack_histogram(lengths, counts, capacity):
            offset = 0
            for length in contents:
                slots.append((length, offset, sequences, bins))
                offset += length
            sequences += bins
        slots.sort()
        length, self.offsets, self.first, bins = (np.array(x, np.int64) for x in (zip(*slots) if slots else ([],) * 4))
        before = np.cumsum(bins) - bins
        self.ranks = before - before[np.searchsorted(length, length)]
        self.keys = length << 44 | self.ranks

    def of(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        slot = np.searchsorted(self.keys, length << 44 | rank, side="right") - 1
        return self.first[slot] + rank - self.ranks[slot], self.offsets[slot]


def pack(pieces: DataFrame, capacity: int, key: list[str]) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` from 1 to ``capacity``.

    ``key`` names the columns that tell pieces apart and order them; rows that
    repeat a key are packed one by one like others.  Offsets leave no gap, and
    sequence ids count from 0.  ``pieces`` is read three times, so it should
    be a stored table.
    """
    groups = pieces.count() // GROUP_ROWS + 1
    spread = pieces.withColumn("rank group", F.pmod(F.xxhash64(*key), F.lit(groups)))
    counts = spread.groupBy("length", "rank group").agg(F.count("*").alias("rows"))
    histogram = sorted(tuple(x) for x in counts.groupBy("length").agg(F.sum("rows")).collect())
    places = Places(*np.array(histogram, np.int64).reshape(-1, 2).T, capacity)

    earlier = Window.partitionBy("length").orderBy("rank group").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("length", "rank group", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("rank before"))
    within = F.row_number().over(Window.partitionBy("length", "rank group").orderBy(*key))
    ranked = spread.withColumn("rank within", within).join(before, ["length", "rank group"])
    ranked = ranked.select(*pieces.columns, (F.col("rank before") + F.col("rank within") - 1).alias("rank"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sequence, offset = places.of(batch["length"].to_numpy(), batch["rank"].to_numpy())
            kept = batch.drop_columns(["rank"])
            yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(sequence), pa.array(offset)], [*kept.schema.names, "sequence_id", "offset"])

    return ranked.mapInArrow(place, StructType([*pieces.schema.fields, StructField("sequence_id", LongType()), StructField("offset", LongType())]))


def joined_sequences(packed: DataFrame) -> DataFrame:
    """The training sequences themselves: ``sequence_id`` and ``ids``, the packed pieces' ids one after another."""
    pieces = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    ids = F.aggregate(pieces, F.lit(b""), lambda done, x: F.concat(done, x["ids"]))
    return packed.groupBy("sequence_id").agg(ids.alias("ids"))
