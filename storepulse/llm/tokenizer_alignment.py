"""How two tokenizers' tokens of the same texts lie over each other, and which ids the corpus links most.

Tokens are laid over each other by their bytes, and cut into groups wherever
both tokenizers end a token.  Most groups hold one token of each.  A table
made beforehand names the id with the same bytes in the other vocabulary, so
their links are counted in an array as long as the vocabulary.  Only the links
of the other groups are counted as pairs of ids.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tiktoken import Encoding
from tokenizers import Tokenizer

from storepulse.llm.encoding import byte_characters
from storepulse.llm.shared import stored
from storepulse.llm.text import blocks, sparing

SPACE = "\u2581"
#: Where byte-level vocabularies of this kind cut texts before they merge bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A pair of ids is frequent from this part of all links on, so there are no more frequent pairs than this.
FREQUENT = 100_000
#: Bytes that are aligned at once.  Each takes some hundred bytes of arrays.
BLOCK = 1 << 20
#: The second id's place in a pair's number.
SHIFT = 32
#: What stands before an id in the groups' text: at the start, in the next group, in the other tokenizer's part, and after another.
MARKS = ("", ";", "|", ",")
START, NEXT, OTHER, AFTER = range(len(MARKS))


class Tokens:
    """Tokens of many texts in one flat array, by a vocabulary's ids."""

    def __init__(self, ids: np.ndarray, counts: np.ndarray, vocabulary: pa.Array):
        self.ids = ids
        self.offsets = np.r_[0, np.cumsum(counts)]
        #: Where each token ends in the bytes of all texts.
        self.raw = vocabulary.take(pa.array(ids))
        self.ends = np.frombuffer(self.raw.buffers()[1], np.int64)[1 : len(ids) + 1]

    def texts(self) -> list[bytes]:
        held, cuts = self.raw.buffers()[2], np.r_[0, self.ends][self.offsets]
        whole = held.to_pybytes() if held is not None else b""
        return [whole[a:b] for a, b in zip(cuts, cuts[1:])]


@dataclass
class Aligner:
    """Two tokenizers, and the table between their vocabularies."""

    encoder: Encoding
    pieces: SentencePieceProcessor
    first_bytes: pa.Array
    second_bytes: pa.Array
    #: For each first id, the second id with the same bytes, or -1.
    partner: np.ndarray
    #: Every id as text with each of ``MARKS`` before it.
    shown: pa.Array

    def tokens(self, texts: list[str]) -> tuple[Tokens, Tokens, np.ndarray]:
        """Both tokenizers' tokens of all texts that have any, and which texts these are."""

        def flat(ids: list[np.ndarray], vocabulary: pa.Array) -> Tokens:
            return Tokens(np.concatenate([np.zeros(0, np.int64), *ids]), np.array([len(x) for x in ids], np.int64), vocabulary)

        spaced = [f" {x}" for x in texts]
        first = [np.array(self.encoder.encode_ordinary(x), np.int64) for x in spaced]
        second = [np.array(x, np.int64) for x in self.pieces.encode(texts, num_threads=1)]
        a, b = flat(first, self.first_bytes), flat(second, self.second_bytes)
        kept = np.array([bool(text) and x == y == whole.encode() for text, whole, x, y in zip(texts, spaced, a.texts(), b.texts())], bool)
        if not kept.all():
            a, b = (flat([x for x, k in zip(ids, kept) if k], v) for ids, v in ((first, self.first_bytes), (second, self.second_bytes)))
        return a, b, np.flatnonzero(kept)


@cache
def aligner(bytes_path: str, pieces_path: str) -> Aligner:
    """This process's aligner, loaded once.

    The byte-level vocabulary's ids are in the order of its merges, so they
    serve as ranks; its special tokens take no part.
    """
    tokenizer = Tokenizer.from_file(bytes_path)
    values = {x: b for b, x in byte_characters().items()}
    special = tokenizer.get_added_tokens_decoder()
    ranks = {bytes(values[x] for x in token): i for token, i in tokenizer.get_vocab().items() if i not in special}
    encoder = Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    first = [b""] * tokenizer.get_vocab_size()
    for raw, i in ranks.items():
        first[i] = raw
    pieces = SentencePieceProcessor(model_file=pieces_path)
    names = [pieces.id_to_piece(i) for i in range(pieces.get_piece_size())]
    second = [bytes([int(x[3:5], 16)]) if pieces.is_byte(i) else x.replace(SPACE, " ").encode() for i, x in enumerate(names)]
    ids = {x: i for i, x in reversed(list(enumerate(second))) if not pieces.is_control(i)}
    shown = [f"{mark}{i}" for mark in MARKS for i in range(max(len(first), len(second)))]
    return Aligner(
        encoder, pieces, pa.array(first, pa.large_binary()), pa.array(second, pa.large_binary()), np.array([ids.get(x, -1) if x else -1 for x in first]), pa.array(shown, pa.large_string())
    )


def groups_as_text(a: Tokens, b: Tokens, group_a: np.ndarray, group_b: np.ndarray, groups: int, shown: pa.Array) -> list[str]:
    """Each text's groups, such as ``1,2|7;5|8,9``; ``group_a`` and ``group_b`` number each token's group."""
    before_a = np.r_[0, np.cumsum(np.bincount(group_a, minlength=groups))]
    before_b = np.r_[0, np.cumsum(np.bincount(group_b, minlength=groups))]
    mark_a = np.full(len(a.ids), AFTER)
    mark_a[before_a[:-1]] = NEXT
    mark_a[a.offsets[:-1]] = START
    mark_b = np.full(len(b.ids), AFTER)
    mark_b[before_b[:-1]] = OTHER
    codes = np.empty(len(a.ids) + len(b.ids), np.int64)
    width = len(shown) // len(MARKS)
    codes[np.arange(len(a.ids)) + before_b[group_a]] = mark_a * width + a.ids
    codes[np.arange(len(b.ids)) + before_a[group_b + 1]] = mark_b * width + b.ids
    parts = shown.take(pa.array(codes))
    cuts = np.frombuffer(parts.buffers()[1], np.int64)[a.offsets + b.offsets]
    whole = parts.buffers()[2].to_pybytes().decode()
    return [whole[x:y] for x, y in zip(cuts, cuts[1:])]


def align_tokenizers(docs: DataFrame, bytes_path: str, pieces_path: str) -> DataFrame:
    """Align the tokens of every whole ``text``, with a space before it, by a byte-level and a piece tokenizer.

    Returns ``doc_id``, the numbers ``n_a`` and ``n_b`` of tokens, ``n_groups``
    and ``n_links``; ``groups`` as text, such as ``1,2|7;5|8,9``; and the links
    for :func:`link_weights`: ``same`` (first ids of the groups whose two ids
    the table pairs) and ``pairs`` (all others).  ``row`` numbers the rows.
    Special tokens' strings are plain text.  A text that is null or empty, or
    whose bytes a tokenizer changes, has no tokens and empty ``groups``.
    Other columns are not read.
    """

    @sparing
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = aligner(bytes_path, pieces_path)
        for block in blocks(batches, "text", BLOCK):
            a, b, kept = known.tokens([x or "" for x in block["text"].to_pylist()])
            counts = np.zeros((4, len(block)), np.int64)
            groups, same, pairs = ([empty] * len(block) for empty in ("", b"", b""))
            if len(kept):
                shared = np.intersect1d(a.ends, b.ends, assume_unique=True)
                group_a, group_b = np.searchsorted(shared, a.ends), np.searchsorted(shared, b.ends)
                # Between two neighbouring ends of either kind, one token of each kind overlap.
                ends = np.union1d(a.ends, b.ends)
                link_a, link_b = np.searchsorted(a.ends, ends), np.searchsorted(b.ends, ends)
                alone = (np.bincount(group_a) == 1) & (np.bincount(group_b) == 1)
                first, second = a.ids[link_a], b.ids[link_b]
                given = alone[group_a[link_a]] & (known.partner[first] == second)
                last = a.ends[a.offsets[1:] - 1]
                link_cuts, given_cuts = np.r_[0, np.searchsorted(ends, last) + 1], np.r_[0, np.cumsum(given)]
                counts[:, kept] = np.diff([a.offsets, b.offsets, np.r_[0, np.searchsorted(shared, last) + 1], link_cuts])
                given_cuts = given_cuts[link_cuts]
                ids, others = first[given].astype("<u4"), (first | second << SHIFT)[~given].astype("<i8")
                texts = groups_as_text(a, b, group_a, group_b, len(shared), known.shown)
                for i, at in enumerate(kept):
                    x, y = given_cuts[i], given_cuts[i + 1]
                    groups[at], same[at], pairs[at] = texts[i], ids[x:y].tobytes(), others[link_cuts[i] - x : link_cuts[i + 1] - y].tobytes()
            names = ("n_a", "n_b", "n_groups", "n_links")
            yield pa.RecordBatch.from_pydict({"row": block["row"], "doc_id": block["doc_id"], **dict(zip(names, counts)), "groups": groups, "same": same, "pairs": pairs})

    counts = "n_a long, n_b long, n_groups long, n_links long"
    id_type = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    return rows.mapInArrow(align, f"row long, doc_id {id_type}, {counts}, groups string, same binary, pairs binary")


def joined(column: pa.Array, dtype: str) -> tuple[np.ndarray, np.ndarray]:
    """All values of a column of binary arrays, and the row that each belongs to."""
    values = column.to_pylist()
    flat = np.frombuffer(b"".join(values), dtype)
    return flat, np.repeat(np.arange(len(values)), [len(x) // flat.itemsize for x in values])


def pair_counts(aligned: DataFrame, bytes_path: str, pieces_path: str) -> DataFrame:
    """``pair`` (first id, and second id in the upper half), its ``links`` in all texts, and ``best``: none of its second id's has more."""

    @sparing
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partner = aligner(bytes_path, pieces_path).partner
        total = np.zeros(len(partner), np.int64)
        for batch in blocks(blocks(batches, "same", BLOCK), "pairs", BLOCK):
            total += np.bincount(joined(batch["same"], "<u4")[0], minlength=len(total))
            pairs, links = np.unique(joined(batch["pairs"], "<i8")[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(links)], ["pair", "links"])
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen | partner[seen] << SHIFT), pa.array(total[seen])], ["pair", "links"])

    counts = aligned.select("same", "pairs").mapInArrow(count, "pair long, links long").groupBy("pair").agg(F.sum("links").alias("links"))
    counts = stored(counts.withColumn("second", F.shiftright("pair", SHIFT)), "pair-counts")
    # One row for each id of the second vocabulary.
    most = F.broadcast(counts.groupBy("second").agg(F.max("links").alias("most")))
    return counts.join(most, "second").select("pair", "links", (F.col("links") == F.col("most")).alias("best"))


def link_weights(aligned: DataFrame, bytes_path: str, pieces_path: str) -> DataFrame:
    """Add to a stored result of :func:`align_tokenizers` what its links weigh in the whole corpus.

    A pair of ids counts as often as links hold it in all texts.  ``n_best``
    is the number of a text's links whose pair has the highest count of its
    second id, ties included, and ``count_sum`` the sum of its links' counts.
    Pairs that the table gives and frequent ones are looked up in arrays, whose
    length the vocabulary bounds; only links of rarer pairs are shuffled.
    """
    counts = stored(pair_counts(aligned, bytes_path, pieces_path), "pair-weights")
    total = counts.agg(F.sum("links")).first()[0] or 0
    partner = aligner(bytes_path, pieces_path).partner
    given = np.flatnonzero(partner >= 0)
    given = aligned.sparkSession.createDataFrame(pa.table({"pair": given | partner[given] << SHIFT, "given": np.ones(len(given), bool)}))
    known = counts.join(F.broadcast(given), "pair", "left").withColumn("known", F.coalesce("given", F.col("links") * FREQUENT >= total)).drop("given")
    table = known.where("known").select("pair", "links", "best").toPandas().sort_values("pair")
    pairs, links, best = table["pair"].to_numpy(np.int64), table["links"].to_numpy(np.int64), table["best"].to_numpy(np.int64)

    @sparing
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partner = aligner(bytes_path, pieces_path).partner
        for batch in blocks(blocks(batches, "same", BLOCK), "pairs", BLOCK):
            same, owner = joined(batch["same"], "<u4")
            others, others_owner = joined(batch["pairs"], "<i8")
            held, owner = np.r_[same | partner[same] << SHIFT, others], np.r_[owner, others_owner]
            at = np.minimum(np.searchsorted(pairs, held), max(0, len(pairs) - 1))
            found = pairs[at] == held if len(pairs) else np.zeros(len(held), bool)
            sums = [np.zeros(len(batch), np.int64) for _ in range(2)]
            for column, values in zip(sums, (best, links)):
                np.add.at(column, owner[found], values[at[found]])
            rare = held[~found][np.argsort(owner[~found], kind="stable")]
            cuts = np.r_[0, np.cumsum(np.bincount(owner[~found], minlength=len(batch)))]
            rest = pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(rare))
            yield pa.RecordBatch.from_arrays([batch["row"], *map(pa.array, sums), rest], ["row", "n_best", "count_sum", "rare"])

    weights = stored(aligned.select("row", "same", "pairs").mapInArrow(weigh, "row long, n_best long, count_sum long, rare array<long>"), "link-weights")
    rare = weights.select("row", F.explode("rare").alias("pair")).join(known.where("not known"), "pair")
    rare = rare.groupBy("row").agg(F.count_if("best").alias("n_best"), F.sum("links").alias("count_sum"))
    sums = weights.drop("rare").unionByName(rare).groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return aligned.drop("same", "pairs").join(sums, "row").drop("row")
