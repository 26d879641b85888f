"""Odd documents that every corpus operator has to bear."""

from __future__ import annotations

import os

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, label string, hashed long, block string"
LONG = " ".join(f"word{i % 997} and{i}" for i in range(30_000))
#: Made up for the tests: nulls, empty and very long texts, repeated rows and texts, odd white space, special tokens.
TEXTS = [
    (1, None), (2, ""), (3, "   \n\t "), (4, "One two three four five six seven."), (5, "One two three four five six seven."),
    (6, "one TWO three four five six seven."), (7, LONG), (8, LONG + " end"), (9, "short text"), (9, "short text"),
    (None, "no id here"), (None, None), (10, "<|endoftext|> a\n\n b <|startoftext|>"), (11, "Straße ΑΣ 日本語 😀 \x1c x\xa0y"), (12, "aaaaaaaaaaaaaaaa's 1234"),
]


@pytest.fixture(scope="session")
def odd_docs(spark):
    rows = [(i, text, "en", None, 1, "x", 0, "y") for i, text in TEXTS]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).persist()


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def tokenizers_dir():
    return os.environ["TOKENIZER_DIR"]
