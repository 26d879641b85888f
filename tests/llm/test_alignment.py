"""Tokens of two tokenizers laid over each other, against an alignment byte by byte."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from storepulse.llm.shared import stored
from storepulse.llm.tokenizer_alignment import align_tokenizers, link_weights

from .conftest import TEXTS

#: Made up for the test: pieces that the tokenizers cut at different places, repeated so that counts tie and differ.
MORE = [(20 + i, text) for i, text in enumerate(["Hello  world\n", "unbelievably odd   tokenisation", "Hello world", "a▁b", "<s> <0x41> A", "naïve café 12345 67"] * 3)]


@pytest.fixture(scope="module")
def paths(tokenizers_dir):
    return os.path.join(tokenizers_dir, "byte_bpe_50k.json"), os.path.join(tokenizers_dir, "piece_bpe_32k.model")


def tokens_of(text, paths):
    """Both tokenizers' ids with the bytes that each stands for; none where a text doesn't survive."""
    first = Tokenizer.from_file(paths[0])
    first.encode_special_tokens = True
    second = SentencePieceProcessor(model_file=paths[1])
    whole = f" {text}".encode()
    encoded = first.encode(f" {text}", add_special_tokens=False)
    pieces = [second.id_to_piece(i) for i in second.encode(text)]
    b = [bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(second.encode(text), pieces)]
    if not text or b"".join(b) != whole:
        return [], []
    byte_of = {chr(x): x for x in [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]}
    byte_of |= {chr(0x100 + n): x for n, x in enumerate(x for x in range(256) if chr(x) not in byte_of)}
    a = [bytes(byte_of[c] for c in token) for token in encoded.tokens]
    assert b"".join(a) == whole
    return list(zip(encoded.ids, a)), list(zip(second.encode(text), b))


def owners(tokens):
    """For each byte, the number of the token that holds it."""
    return [i for i, (_, raw) in enumerate(tokens) for _ in raw]


def by_bytes(text, paths):
    a, b = tokens_of(text or "", paths)
    links = sorted(set(zip(owners(a), owners(b))))
    groups, held = [], ([], [])
    for at, (x, y) in enumerate(zip(owners(a), owners(b))):
        for ids, token, tokens in ((held[0], x, a), (held[1], y, b)):
            if not ids or ids[-1] != token:
                ids.append(token)
        after = [o[at + 1] if at + 1 < len(o) else -1 for o in (owners(a), owners(b))]
        if after[0] != x and after[1] != y:
            groups.append("|".join(",".join(str(t[i][0]) for i in ids) for ids, t in zip(held, (a, b))))
            held = ([], [])
    return len(a), len(b), groups, [(a[x][0], b[y][0]) for x, y in links]


def test_alignment_equals_one_by_bytes(spark, odd_docs, no_docs, paths):
    short = [(i, text) for i, text in TEXTS if len(text or "") < 1000] + MORE
    docs = odd_docs.where("length(text) < 1000 or text is null").select("doc_id", "text").unionByName(spark.createDataFrame(MORE, "doc_id long, text string"))
    expected = [(i, *by_bytes(text, paths)) for i, text in short]
    counts = Counter(link for *_, links in expected for link in links)
    best = {}
    for (_, b), n in counts.items():
        best[b] = max(n, best.get(b, 0))
    rows = link_weights(stored(align_tokenizers(docs, *paths), "alignments"), *paths).collect()
    found = sorted((x.doc_id or 0, x.n_a, x.n_b, x.n_groups, x.n_links, x.n_best, x.count_sum, x.groups) for x in rows)
    assert found == sorted(
        (i or 0, a, b, len(groups), len(links), sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links), ";".join(groups))
        for i, a, b, groups, links in expected
    )
    assert link_weights(stored(align_tokenizers(no_docs, *paths), "alignments"), *paths).count() == 0


def test_long_texts_are_aligned_whole(odd_docs, paths):
    rows = {x.doc_id: x for x in align_tokenizers(odd_docs, *paths).where("doc_id in (7, 8)").collect()}
    assert rows[8].groups.startswith(rows[7].groups) and rows[8].n_groups == rows[7].n_groups + 1
    assert hashlib.sha256(rows[7].groups.encode()).digest() != hashlib.sha256(rows[8].groups.encode()).digest()
