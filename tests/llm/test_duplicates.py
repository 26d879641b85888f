"""Exact and near duplicates against brute force."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from storepulse.llm import near_duplicates
from storepulse.llm.components import components
from storepulse.llm.exact_dedup import copy_groups, drop_exact_copies
from storepulse.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups

from .conftest import TEXTS


def test_exact_copies_keep_the_greatest_id(odd_docs, no_docs):
    groups = {}
    for i, text in TEXTS:
        groups.setdefault(text or "", []).append(i)
    expected = sorted((i or 0, max((x for x in ids if x), default=0), len(ids)) for ids in groups.values() for i in ids)
    assert sorted((x.doc_id or 0, x.keep_id or 0, x.group_size) for x in copy_groups(odd_docs).collect()) == expected
    kept = drop_exact_copies(odd_docs)
    assert kept.columns == odd_docs.columns
    assert sorted((x.text or "", x.doc_id or 0) for x in kept.collect()) == sorted((text, max((x for x in ids if x), default=0)) for text, ids in groups.items())
    assert copy_groups(no_docs).count() == drop_exact_copies(no_docs).count() == 0


def test_a_shuffled_filter_takes_no_texts_along(odd_docs, monkeypatch):
    monkeypatch.setattr("storepulse.llm.bloom.BROADCAST_ROWS", 0)
    groups = copy_groups(odd_docs.drop("label"))
    plan = groups._jdf.queryExecution().optimizedPlan().toString()
    joined = [x for x in plan.splitlines() if "Join" in x or "text#" in x]
    assert any("Join" in x for x in joined)
    assert groups.count() == len(TEXTS)
    for join in plan.split("Join")[1:]:
        # Below each join, texts are hashed before they could be shuffled.
        assert "Project" in join.split("text#")[0]


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda x: x[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def expected_components(rows):
    sets = {i: shingles(text) for i, text in rows if i is not None}
    component = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((component[a], component[b]))
                component = {i: low if c == high else c for i, c in component.items()}
    return component


def test_near_duplicates_equal_all_pairs(spark):
    draw = random.Random(4)
    rows = []
    for _ in range(12):
        words = [f"w{draw.randrange(500)}" for _ in range(draw.choice([3, 6, 12, 40, 127, 160, 600]))]
        for _ in range(12):
            changed = [x if draw.random() > 0.015 else f"v{draw.randrange(99)}" for x in words]
            rows.append((len(rows), " ".join(changed[: max(1, len(words) - draw.randrange(4))])))
    found = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {x.doc_id: x.component_id for x in found.collect()} == expected_components(rows)


def test_calls_stay_small_in_a_large_family(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 10_000)
    # 2000 members of 200 shingles make 40 blocks of about 50.
    members = spark.range(2000).select(F.lit(0).cast("long").alias("leader"), F.col("id").alias("doc_id"))
    rows = near_duplicates.block_pairs(members, members.select("doc_id", F.lit(200).cast("long").alias("n_shingles")))
    calls = [x["count"] for x in rows.groupBy("call").count().collect()]
    assert sum(calls) == 2000 * 40
    assert max(calls) < 5 * near_duplicates.CALL_ROWS
    assert rows.groupBy("pair").agg(F.countDistinct("call").alias("n")).where("n > 1").count() == 0


def test_near_duplicates_of_odd_documents(odd_docs, no_docs):
    found = near_duplicate_groups(odd_docs).collect()
    assert len(found) == len(TEXTS)
    assert {x.doc_id: x.component_id for x in found if x.doc_id} == {i: 4 if i in (4, 5, 6) else 7 if i == 8 else i for i, _ in TEXTS if i}
    assert all(x.component_id is None for x in found if x.doc_id is None)
    assert sorted(x.doc_id or 0 for x in drop_near_duplicates(odd_docs).collect()) == sorted(i or 0 for i, _ in TEXTS if i not in (5, 6, 8))
    assert near_duplicate_groups(no_docs).count() == 0


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, 101), (102, 101), (101, 100), (7, 7)]
    found = {x.node: x.component for x in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 1 for i in range(2, 41)} | {101: 100, 102: 100}
