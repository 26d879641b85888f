"""Near duplicates: an exact join of documents whose sets of word shingles overlap in a given share.

Two sets that are similar enough differ in few shingles.  A hash deals each
set's shingles into parts, and the exclusive or of a part's hashes stands for
its contents, so each shingle that differs spoils one part at most.  Of any
``d + 1`` parts of one set, then, one at least is found among as many parts of
every set that differs from it in up to ``d`` shingles, if both choose their
parts in the same order.  Sets that share such a part meet; bit sketches of
parities dismiss most pairs, and the shingles themselves decide the rest.

The number of parts depends on the size band.  A set large enough to have
partners in the next band deals its shingles for that band too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.llm.bloom import bits_of, block_count, block_of, broadcast_if_small, may_hold, word_of
from storepulse.llm.components import components
from storepulse.llm.shared import stored
from storepulse.llm.shingles import set_signatures, shingle_sets, sketches
from storepulse.llm.text import blocks, mixed, sparing, texts_of

WIDTH = 5
#: Sets are linked when their intersection is at least this percentage of their union.
PERCENT = 80
#: Parts for each shingle of a band's largest set.
PARTS = 0.4
LEAST_PARTS = 16
#: Families are compared in blocks of about so many shingles and texts at most, and about so many texts share a task's call.
BLOCK_SHINGLES = 250_000
CALL_ROWS = 500
#: Bytes of text whose shingles are held at once; each takes some ten times as much.
CALL_BYTES = 1 << 20


def part_keys(shingles: np.ndarray, offsets: np.ndarray, band: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of each set's leading parts, with the set that each belongs to; ``band`` is the largest size in its band.

    Parts with more shingles lead, as fewer other sets have them; empty parts
    come last.  Any two similar sets of one band share a key.
    """
    sizes = np.diff(offsets)
    # The sets of a pair differ in up to (100 - PERCENT) / PERCENT of either one's size.
    wanted = sizes * (100 - PERCENT) // PERCENT + 1
    parts = np.maximum((PARTS * band).astype(np.int64), LEAST_PARTS)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    part = ((shingles >> np.uint64(32)) * parts[owner].astype(np.uint64) >> np.uint64(32)).astype(np.int64)
    starts = np.flatnonzero(np.r_[True, (owner[1:] != owner[:-1]) | (part[1:] != part[:-1])]) if len(part) else part
    content = np.bitwise_xor.reduceat(mixed(shingles), starts) if len(part) else shingles
    filled = np.diff(np.r_[starts, len(part)])
    owner, part = owner[starts], part[starts]

    lacking = np.flatnonzero(np.bincount(owner, minlength=len(sizes)) < np.where(sizes > 0, wanted, 0))
    for row in lacking:
        empty = np.setdiff1d(np.arange(parts[row]), part[owner == row])
        owner, part = np.r_[owner, np.full(len(empty), row)], np.r_[part, empty]
        content, filled = np.r_[content, np.zeros(len(empty), np.uint64)], np.r_[filled, np.zeros(len(empty), np.int64)]

    order = np.lexsort((part, -filled, owner))
    owner, part, content = owner[order], part[order], content[order]
    count = np.bincount(owner, minlength=len(sizes))
    place = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
    leading = place < wanted[owner]
    owner = owner[leading]
    return mixed(content[leading] + mixed(part[leading] + (band[owner] << 32))), owner


def described(docs: DataFrame) -> DataFrame:
    """Each row's ``doc_id``, ``n_shingles``, the two values ``s1`` and ``s2`` that stand for its set, and its ``keys``."""

    @sparing
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text", CALL_BYTES):
            shingles, offsets = shingle_sets(texts_of(block, "text"), WIDTH)
            sizes = np.diff(offsets)
            band = 2 ** np.ceil(np.log2(np.maximum(sizes, 1) + 1)).astype(np.int64) - 1
            keys, owner = part_keys(shingles, offsets, band)
            # A partner in the next band has more than ``band`` shingles.
            near = sizes * 100 >= (band + 1) * PERCENT
            upper = part_keys(shingles[np.repeat(near, sizes)], np.r_[0, np.cumsum(sizes[near])], band[near] * 2 + 1)
            keys, owner = np.r_[keys, upper[0]], np.r_[owner, np.flatnonzero(near)[upper[1]]]
            order = np.argsort(owner, kind="stable")
            cuts = np.r_[0, np.cumsum(np.bincount(owner, minlength=len(sizes)))]
            signature = set_signatures(shingles, offsets).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [
                    block["doc_id"],
                    pa.array(sizes),
                    pa.array(signature[:, 0]),
                    pa.array(signature[:, 1]),
                    pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(keys[order].view(np.int64))),
                ],
                ["doc_id", "n_shingles", "s1", "s2", "keys"],
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(describe, "doc_id long, n_shingles long, s1 long, s2 long, keys array<long>")


def families_of(keys: DataFrame) -> DataFrame:
    """Sets that share a part's key with the family's ``leader``, the least document that has the key: ``leader``, ``doc_id``.

    Any two sets with a common key are in one family at least.  Only keys that
    may occur twice are shuffled a second time.
    """
    repeated = keys.groupBy("key").agg(F.min("doc_id").alias("leader"), F.max("doc_id").alias("last"))
    repeated = stored(repeated.where("leader != last").select("key", "leader"), "repeated-keys")
    size = block_count(repeated.count())
    words = repeated.groupBy(block_of(F.col("key"), size).alias("block")).agg(F.bit_or(word_of(bits_of(F.col("key")))).alias("word"))
    members = may_hold(keys, "key", stored(words, "key-filter"), size, "may_repeat").where("may_repeat")
    return members.select("key", "doc_id").join(repeated, "key").select("leader", "doc_id").distinct()


def linked_pairs(shingles: np.ndarray, offsets: np.ndarray, side: np.ndarray) -> list[tuple[int, int]]:
    """Links that connect all similar sets of a family's block; pairs that earlier links connect are left out.

    ``side`` tells the two blocks apart whose sets are compared with each
    other; where all values are equal, all sets are compared.
    """
    sizes = np.diff(offsets)
    bits = 1 << max(6, int(sizes.max()).bit_length() + 1)
    rows = sketches(shingles, offsets, bits).view(np.uint64)
    one_side = bool((side == side[0]).all())
    group = np.arange(len(sizes))
    links = []
    for a in range(len(sizes) - 1):
        b = np.arange(a + 1, len(sizes))
        total = sizes[a] + sizes[b]
        b = b[(np.minimum(sizes[a], sizes[b]) * 100 >= np.maximum(sizes[a], sizes[b]) * PERCENT) & (one_side | (side[b] != side[a])) & (group[b] != group[a])]
        total = sizes[a] + sizes[b]
        differing = np.bitwise_count(rows[b] ^ rows[a]).sum(1, dtype=np.int64)
        # Similar sets share all but (100 - PERCENT) / (100 + PERCENT) of what both hold.
        for other in b[differing * (100 + PERCENT) <= total * (100 - PERCENT)]:
            if group[other] != group[a]:
                common = len(np.intersect1d(shingles[offsets[a] : offsets[a + 1]], shingles[offsets[other] : offsets[other + 1]], assume_unique=True))
                if 100 * common >= PERCENT * (sizes[a] + sizes[other] - common):
                    links.append((a, int(other)))
                    group[group == group[other]] = group[a]
    return links


def block_pairs(families: DataFrame, sizes: DataFrame) -> DataFrame:
    """Each family member once for every pair of blocks it is in: ``call``, ``pair``, ``own`` (its block) and ``doc_id``.

    The number of calls follows from these rows, which in a large family are
    many more than its members, so a call's size doesn't grow with the family.
    """
    members = families.join(sizes, "doc_id")
    blocks_needed = F.greatest(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES), F.ceil(F.count("*") / CALL_ROWS))
    cuts = members.groupBy("leader").agg(blocks_needed.cast("int").alias("cuts"), F.count("*").alias("members"))
    cuts = stored(cuts, "family-blocks")
    rows = cuts.agg(F.sum(F.col("members") * F.col("cuts"))).first()[0] or 0
    members = members.join(cuts, "leader").withColumn("own", F.pmod(F.xxhash64("doc_id"), F.col("cuts")).cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("cuts") - 1))
    members = members.select("leader", "doc_id", "own", other.alias("other"))
    pair = F.xxhash64(F.struct("leader", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j")))
    return members.select(F.pmod(pair, F.lit(max(1, rows // CALL_ROWS))).alias("call"), pair.alias("pair"), "own", "doc_id")


def links_within(families: DataFrame, docs: DataFrame, sizes: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` that connect all similar documents of each family.

    A family is cut into blocks, and each pair of blocks is compared by
    itself, so no task holds a large family.
    """
    texts = block_pairs(families, sizes).join(docs, "doc_id").select("call", "pair", "own", "doc_id", "text")

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by([("pair", "ascending"), ("doc_id", "ascending")]).combine_chunks()
        pair, side, ids = (table[x].to_numpy() for x in ("pair", "own", "doc_id"))
        starts = np.flatnonzero(np.r_[True, pair[1:] != pair[:-1]])
        ends = np.r_[starts[1:], len(pair)]
        size = np.cumsum(pc.fill_null(pc.binary_length(table["text"]), 0).to_numpy().astype(np.int64))
        # Whole pairs of blocks, as many as fit.
        portion = size[ends - 1] // CALL_BYTES
        found = []
        for group in np.split(np.arange(len(starts)), np.flatnonzero(np.diff(portion)) + 1):
            first, last = starts[group[0]], ends[group[-1]]
            shingles, offsets = shingle_sets(texts_of(table.slice(first, last - first).to_batches()[0], "text"), WIDTH)
            for a, b in zip(starts[group], ends[group]):
                own = offsets[a - first : b - first + 1]
                found += [(ids[a + x], ids[a + y]) for x, y in linked_pairs(shingles[own[0] : own[-1]], own - own[0], side[a:b])]
        return pa.table({"a": pa.array([x for x, _ in found], pa.int64()), "b": pa.array([y for _, y in found], pa.int64())})

    return texts.groupBy("call").applyInArrow(compare, "a long, b long")


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n_shingles`` and ``component_id``, the least ``doc_id`` reachable by links.

    Words are runs of characters without white space, with A-Z in lower case.
    A document's set holds its distinct shingles of five words; a shorter text
    is one shingle as a whole.  Documents without words are linked with
    nothing.  ``doc_id`` is a whole number; rows that repeat one count as one
    document, and a row without one is linked with nothing.  Other columns are
    not read.
    """
    found = stored(described(docs), "shingle-parts")
    usable = found.where("n_shingles > 0 and doc_id is not null")
    classes = usable.groupBy("n_shingles", "s1", "s2").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    classes = stored(classes.where("first != last").drop("last"), "equal-sets")
    same = usable.select("doc_id", "n_shingles", "s1", "s2").join(classes, ["n_shingles", "s1", "s2"]).where("doc_id != first")
    same = stored(same.select("doc_id", "first").distinct(), "copies")

    # Of equal sets, one looks for partners.
    keys = usable.join(broadcast_if_small(same.select("doc_id")), "doc_id", "left_anti").select("doc_id", F.explode("keys").alias("key"))
    families = stored(families_of(keys), "families")

    needed = families.select("doc_id").distinct()
    size = block_count(needed.count())
    hashed = F.xxhash64("doc_id")
    words = needed.groupBy(block_of(hashed, size).alias("block")).agg(F.bit_or(word_of(bits_of(hashed))).alias("word"))
    texts = docs.select(F.col("doc_id").cast("long"), "text").withColumn("hashed", F.xxhash64(F.col("doc_id").cast("long")))
    texts = may_hold(texts, "hashed", stored(words, "family-filter"), size, "in_family").where("in_family").select("doc_id", "text")
    links = links_within(families, texts, usable.select("doc_id", "n_shingles"))

    reached = components(links.unionByName(same.select(F.col("doc_id").alias("a"), F.col("first").alias("b"))))
    reached = reached.withColumnRenamed("node", "doc_id")
    return found.select("doc_id", "n_shingles").join(reached, "doc_id", "left").select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group of near duplicates, the one with the least ``doc_id``; all columns stay."""
    groups = near_duplicate_groups(docs)
    dropped = stored(groups.where("doc_id != component_id").select("doc_id").distinct(), "dropped")
    return docs.join(broadcast_if_small(dropped), "doc_id", "left_anti")
