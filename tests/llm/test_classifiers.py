"""Held-out accuracy of the trained classifiers, on made-up texts, and their scores of odd ones."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest

from storepulse.llm import quality_classifier, quality_rules, toxicity

from .conftest import TEXTS

WORDS = [a + b + c for a in ("ba", "ko", "mi", "tu") for b in ("ra", "li", "ne") for c in ("", "s", "den", "fo")]
INSULTS = ["grobnik", "zzwarf", "xulpatt"]


def texts(seed, spoil):
    """Word salad with label 1, spoiled in every other text, then with label 0."""
    draw = random.Random(seed)
    rows = []
    for i in range(300):
        words = [draw.choice(WORDS) for _ in range(draw.randrange(25, 80))]
        rows.append((i, " ".join(spoil(draw, words) if i % 2 else words), 0 if i % 2 else 1))
    return rows


def accuracy(scores, rows, good):
    labels = {i: label == good for i, _, label in rows}
    return sum((x.score >= 0.5) == labels[x.doc_id] for x in scores.collect()) / len(rows)


def frame(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, label int")


def symbols(draw, words):
    return [x + draw.choice(["%%%", "###"]) for x in words]


def insulted(draw, words):
    return [*words[:9], draw.choice(INSULTS), *words[9:]]


def test_quality_classifier(spark, odd_docs, no_docs):
    learn, check = texts(1, symbols), texts(2, symbols)
    vectors, network = quality_classifier.train_quality(frame(spark, learn), frame(spark, learn))
    assert accuracy(quality_classifier.score_quality(frame(spark, check), vectors, network), check, 1) > 0.95
    scores = quality_classifier.score_quality(odd_docs, vectors, network).collect()
    assert len(scores) == len(TEXTS) and all(0 <= x.score <= 1 for x in scores)
    assert quality_classifier.score_quality(no_docs, vectors, network).count() == 0


def test_quality_rules(spark, odd_docs, no_docs):
    learn, check = texts(1, symbols), texts(2, symbols)
    model = quality_rules.train_rules(frame(spark, learn))
    assert accuracy(quality_rules.judge_quality(frame(spark, check), model), check, 1) > 0.95
    # Made up: a repeated line, and a window of words found twice.
    repeated = "\n".join(["a b c d e f g h"] * 2 + ["", "", "x # |"])
    row = quality_rules.judge_quality(spark.createDataFrame([(1, repeated)], "doc_id long, text string"), model).first()
    assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words, row.base_failed, row.kept) == (19, 19, 2, 1, 16, True, False)
    judged = {x.doc_id: x for x in quality_rules.judge_quality(odd_docs, model).collect()}
    assert judged[1].n_words == judged[2].n_words == judged[3].n_words == 0 and judged[1].base_failed
    assert judged[7].n_words == 60_000 and judged[7].n_repeat_words == 0
    assert quality_rules.judge_quality(no_docs, model).count() == 0


def test_toxicity_finds_changed_insults(spark, odd_docs, no_docs):
    learn, check = texts(1, insulted), texts(2, insulted)
    model = toxicity.train_toxicity(frame(spark, [(i, text, 1 - label) for i, text, label in learn]))
    assert accuracy(toxicity.score_toxicity(frame(spark, check), model), check, 0) > 0.95
    spaced, clean = spark.createDataFrame([(1, "ba ra g r o b n i k ne"), (2, "bara kone")], "doc_id long, text string").collect()
    scores = model.probabilities(pa.array([spaced.text, clean.text, "bara gro.bnik"], "large_string"))
    assert scores[0] > 0.5 > scores[1] and scores[2] > scores[1]
    assert len(toxicity.score_toxicity(odd_docs, model).collect()) == len(TEXTS)
    assert toxicity.drop_toxic(odd_docs, model).columns == odd_docs.columns
    assert toxicity.drop_toxic(no_docs, model).count() == 0


def test_row_order_changes_no_score(spark):
    learn, check = frame(spark, texts(1, insulted)), frame(spark, texts(2, insulted)[:50])
    for train, score in (
        (toxicity.train_toxicity, lambda model: toxicity.score_toxicity(check, model)),
        (quality_rules.train_rules, lambda model: quality_rules.judge_quality(check, model)),
        (lambda rows: quality_classifier.train_quality(learn, rows), lambda model: quality_classifier.score_quality(check, *model)),
    ):
        one, other = ({x.doc_id: x.score for x in score(train(rows)).collect()} for rows in (learn.coalesce(1), learn.repartition(5, "text")))
        assert one == pytest.approx(other, abs=1e-9)


def test_without_labels_texts_pass(spark, odd_docs, no_docs):
    nothing = frame(spark, []).limit(0)
    assert toxicity.drop_toxic(odd_docs, toxicity.train_toxicity(nothing)).count() == len(TEXTS)
    assert {x.score for x in quality_rules.judge_quality(odd_docs, quality_rules.train_rules(nothing)).collect()} == {0.5}
    vectors, network = quality_classifier.train_quality(no_docs, nothing)
    assert {x.score for x in quality_classifier.score_quality(odd_docs, vectors, network).collect()} == {0.5}


def test_one_label_alone_is_refused(spark):
    with pytest.raises(ValueError):
        quality_rules.train_rules(frame(spark, [(1, "a b", 1), (2, "c", 1)]))
