"""Token files, byte-pair encoding and packing against the tokenizers library."""

from __future__ import annotations

import itertools
import os

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from storepulse.llm import bpe, packing, token_files
from storepulse.llm.configurations import pack_histogram
from storepulse.llm.encoding import TextEncoder
from storepulse.llm.shared import shared_folder, stored

from .conftest import TEXTS


def ids_of(path, text, end=()):
    return [*Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids, *end]


def test_token_files_give_back_every_text(spark, odd_docs, tokenizers_dir):
    path = os.path.join(tokenizers_dir, "byte_bpe_50k.json")
    folder = shared_folder(spark, "tokens")
    token_files.write_token_files(odd_docs, folder, path, end_id=2)
    rows = sorted(token_files.read_token_files(spark, folder).collect(), key=lambda x: x.start)
    assert [x.doc_id for x in rows] == sorted((i for i, _ in TEXTS), key=lambda x: (x is not None, x))
    assert [x.start for x in rows] == [0, *itertools.accumulate(x.n_tokens for x in rows)][:-1]
    found = sorted((x.doc_id or 0, np.frombuffer(x.ids, "<u4").tolist()) for x in rows)
    assert found == sorted((i or 0, ids_of(path, text, [2])) for i, text in TEXTS)


def test_a_word_is_encoded_once_whatever_marks_follow_it(tokenizers_dir):
    path = os.path.join(tokenizers_dir, "byte_bpe_50k.json")
    encoder, seen = TextEncoder(path), []
    encode_word = encoder.word
    encoder.word = lambda word: seen.append(word) or encode_word(word)
    text = "So Zanzibar, Zanzibar Zanzibar. Çédille! Çédille Zanzibar.\nÇédille, Zanzibar?\nÇédille  \n Zanzibar"
    assert np.frombuffer(encoder.encode(text), "<u4").tolist() == ids_of(path, text)
    assert len(seen) == len(set(seen)) > 0


def test_a_text_looks_each_distinct_piece_up_once(tokenizers_dir):
    path = os.path.join(tokenizers_dir, "byte_bpe_50k.json")
    seen = []

    class Watched(TextEncoder):
        def __getitem__(self, piece):
            seen.append(piece)
            return super().__getitem__(piece)

    text = "Over the hill, over the river, over the hill again.\n" * 50
    assert np.frombuffer(Watched(path).encode(text), "<u4").tolist() == ids_of(path, text)
    assert len(seen) == len(set(seen)) > 0


#: Made up for the test: characters around which a tokenizer may cut a text or not.
AROUND_CUTS = [
    "a", "word", "é", "×", "ж", "Ω", "ʰ", "\u0345", "\u0301", "漢字", "😀", "1", "23", "²", "½", ",", ".", "_", "“", "·", "'", "'s", "'start", "<|endoftext|>",
    " ", " ", "  ", "\n", "\n\n", "\t", "\r\n", "\v", "\x00", "\x1c", "\x7f", "\x85", "\xa0", "\u2003", "\u200b", "\u3000",
]


def test_texts_of_odd_characters_match_the_library(tokenizers_dir):
    path = os.path.join(tokenizers_dir, "byte_bpe_50k.json")
    library, random = Tokenizer.from_file(path), np.random.default_rng(1)
    texts = [None, "", *("".join(random.choice(AROUND_CUTS, random.integers(1, 12))) for _ in range(5000)), "", None]
    batch = pa.RecordBatch.from_arrays([pa.array(texts)], ["text"]).slice(1)
    found = [np.frombuffer(x, "<u4").tolist() for x in TextEncoder(path).encode_all(batch, "text")]
    assert found == [library.encode(x or "", add_special_tokens=False).ids for x in texts[1:]]


def test_token_files_of_an_empty_table(spark, no_docs, tokenizers_dir):
    folder = shared_folder(spark, "tokens")
    token_files.write_token_files(no_docs, folder, os.path.join(tokenizers_dir, "byte_bpe_50k.json"), end_id=2)
    assert token_files.read_token_files(spark, folder).count() == 0


def test_word_tokens_match_the_library(odd_docs, no_docs, tokenizers_dir):
    path = os.path.join(tokenizers_dir, "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    rows = bpe.decode_ids(bpe.encode_texts(odd_docs, path), path).collect()
    expected = [(i or 0, ids, library.decode(ids, skip_special_tokens=False)) for i, text in TEXTS for ids in [ids_of(path, text)]]
    assert sorted((x.doc_id or 0, x.ids, x.decoded) for x in rows) == sorted(expected)
    assert bpe.encode_texts(no_docs, path).count() == 0


def test_packed_pieces_rebuild_every_text(odd_docs, no_docs, tokenizers_dir):
    path = os.path.join(tokenizers_dir, "byte_bpe_50k.json")
    pieces = stored(packing.token_pieces(odd_docs, path, end_id=0, capacity=64), "pieces")
    packed = packing.pack(pieces, 64, ["doc_id", "piece", "start"]).collect()
    in_order = sorted(packed, key=lambda x: (x.sequence_id, x.offset))
    for _, group in itertools.groupby(in_order, key=lambda x: x.sequence_id):
        group = list(group)
        assert [x.offset for x in group] == [0, *itertools.accumulate(x.length for x in group)][:-1]
        assert sum(x.length for x in group) <= 64
    text = b"".join(x.ids for x in sorted(packed, key=lambda x: x.piece) if x.doc_id == 7)
    assert np.frombuffer(text, "<u4").tolist() == ids_of(path, dict(TEXTS)[7], [0])
    assert len(packed) == pieces.count()
    assert packing.pack(stored(packing.token_pieces(no_docs, path, 0, 64), "pieces"), 64, ["doc_id"]).count() == 0


@pytest.mark.parametrize("seed", range(3))
def test_few_bins_hold_every_length(seed):
    random = np.random.default_rng(seed)
    lengths = np.sort(random.choice(np.arange(1, 101), 40, replace=False))
    counts = random.integers(1, 300, 40)
    packed = pack_histogram(lengths, counts, 100)
    held = dict.fromkeys(lengths.tolist(), 0)
    for contents, bins in packed:
        assert sum(contents) <= 100
        for length in contents:
            held[length] += bins
    assert list(held.values()) == counts.tolist()
    assert sum(bins for _, bins in packed) <= 1.01 * first_fit(lengths, counts)


def first_fit(lengths, counts):
    """Bins that the items take when each, longest first, goes to the first bin with room."""
    rooms = []
    for length in np.repeat(lengths, counts)[::-1].tolist():
        at = next((i for i, room in enumerate(rooms) if room >= length), None)
        if at is None:
            rooms.append(100 - length)
        else:
            rooms[at] -= length
    return len(rooms)
