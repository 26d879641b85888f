"""Periodic runs against a search of every period, and shards of equal bytes."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import numpy as np
import pytest

from storepulse.llm.differencing import differenced
from storepulse.llm.periodic_runs import find_runs
from storepulse.llm.shared import shared_folder
from storepulse.llm.sharding import read_shards, write_shards

from .conftest import TEXTS

WHITE = re.compile("[ \t-\r]+")


def words_of(text):
    return [x for x in WHITE.split(text or "") if x]


def every_run(words):
    """All runs, found by walking through the words once for each period."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        at = 0
        while at + period < len(words):
            start = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            length = at - start + period
            if at > start and length >= max(6, 4 * period):
                found.setdefault((start, length), period)
            at += 1
    return sorted((start, period, length) for (start, length), period in found.items())


def looping(seed):
    """Made up for the test: words from a small alphabet, with stretches that repeat."""
    draw = random.Random(seed)
    words = []
    for _ in range(draw.randrange(8)):
        pattern = [draw.choice("abcde"[: draw.randrange(1, 6)]) for _ in range(draw.randrange(1, 12))]
        words += (pattern * draw.randrange(1, 12))[: draw.randrange(1, 90)]
    return " ".join(words)


def test_runs_equal_a_search_of_every_period(spark, odd_docs, no_docs):
    texts = [(seed, looping(seed)) for seed in range(400)] + [(400, "x " * 5), (401, "x " * 6), (402, "a b " * 4), (403, "a b " * 3 + "a")]
    rows = {x.doc_id: x for x in find_runs(spark.createDataFrame(texts, "doc_id long, text string").repartition(3)).collect()}
    for i, text in texts:
        words, runs = words_of(text), every_run(words_of(text))
        assert [(x.start, x.period, x.length) for x in rows[i].runs] == runs
        dropped = {at for start, period, length in runs for at in range(start + period, start + length)}
        assert rows[i].collapsed == " ".join(x for at, x in enumerate(words) if at not in dropped)
    odd = find_runs(odd_docs).collect()
    assert sorted((x.doc_id or 0, x.collapsed) for x in odd) == sorted((i or 0, " ".join(words_of(text))) for i, text in TEXTS)
    assert all(x.runs == [] for x in odd)
    assert find_runs(no_docs).count() == 0


def test_differencing_evens_out_sums():
    draw = np.random.default_rng(0)
    sizes = np.sort(draw.integers(1, 20_000, 2000))[::-1]
    sums = np.bincount(differenced(sizes, 16), sizes, 16)
    assert sums.max() - sums.min() <= 10
    assert sorted(differenced(np.array([8, 7, 6, 5, 4]), 2)) == [0, 0, 0, 1, 1]
    assert len(differenced(np.zeros(0, np.int64), 4)) == 0 and differenced(np.array([3]), 4).tolist() == [0]


@pytest.mark.parametrize("cells", [4, 1 << 14])
def test_shards_keep_copies_together(spark, odd_docs, no_docs, monkeypatch, cells):
    monkeypatch.setattr("storepulse.llm.sharding.CELLS", cells)
    monkeypatch.setattr("storepulse.llm.sharding.CHUNK_ROWS", 3)
    folder = shared_folder(spark, "shards")
    write_shards(odd_docs, folder, 3)
    rows = read_shards(spark, folder, odd_docs.schema).collect()
    assert sorted(map(str, (x.document for x in rows))) == sorted(map(str, odd_docs.collect()))
    slots, shards = defaultdict(list), defaultdict(set)
    for row in rows:
        slots[row.shard].append(row.slot)
        shards[row.document.text or ""].add(row.shard)
    assert all(sorted(x) == list(range(len(x))) for x in slots.values()) and set(slots) <= {0, 1, 2}
    assert all(len(x) == 1 for x in shards.values())
    folder = shared_folder(spark, "shards")
    write_shards(no_docs, folder, 3)
    assert read_shards(spark, folder, no_docs.schema).count() == 0
