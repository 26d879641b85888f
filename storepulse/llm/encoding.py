"""Encoding whole texts with a public tokenizer, at several times its plain speed."""

from __future__ import annotations

import json
import re
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.models import BPE

from storepulse.llm.text import flat_bytes, texts_of

#: Pieces that an encoder's newer and older memory hold each.
REMEMBERED = 250_000
#: Characters of the longest piece that is remembered.
LONGEST = 64


def byte_characters() -> dict[int, str]:
    """The character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 bytes stand for themselves, the others follow from U+0100 on.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    rest = iter(range(0x100, 0x200))
    return {b: chr(b if b in printable else next(rest)) for b in range(256)}


def among(size: int, *members: int) -> np.ndarray:
    table = np.zeros(size, bool)
    table[list(members)] = True
    return table


ALNUM = among(256, *(b for b in range(128) if chr(b).isalnum()))
MARK = ~ALNUM & (np.arange(256) < 128)
BLANK = among(256, *b"\t\n\v\f\r ")
#: Bytes that begin a character other than white space; some that may begin either are left out.
VISIBLE = among(256, *range(0x21, 0x7F), *range(0xC3, 0xE0), *range(0xE4, 0xF5))
#: Both bytes of the Latin, Greek and Cyrillic letters beyond ASCII, as one number.
LETTER = among(1 << 16, *(int.from_bytes(chr(c).encode(), "big") for c in range(0x80, 0x530) if chr(c).isalpha()))


def piece_starts(raw: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Whether a piece starts at each byte of texts that lie one after another; one more entry than bytes.

    A byte-level tokenizer never joins a word with the mark or white space
    after it, nor anything with the last white space before a visible
    character, except that a space belongs to what follows it.
    """
    starts = np.zeros(len(raw) + 1, bool)
    starts[offsets] = True
    at = np.flatnonzero(MARK[raw])
    mark = raw[at]
    around = np.concatenate([np.zeros(2, np.uint8), raw, np.zeros(1, np.uint8)])
    last = around[at + 1]
    after_word = ALNUM[last] | LETTER[around[at].astype(np.uint16) << 8 | last]
    parting = BLANK[mark] & VISIBLE[around[at + 3]] & ~starts[at + 1]
    starts[at[after_word | parting]] = True
    starts[at[parting & (mark != ord(" "))] + 1] = True
    return starts


class TextEncoder(dict):
    """Ids of whole texts as little-endian unsigned 32-bit integers.

    Texts are cut where a byte-level tokenizer never joins characters, mostly
    into words and the marks between them.  Each distinct piece of many texts
    is looked up once, and encoded only if it is not remembered from earlier
    ones; it is forgotten when twice as many new ones have come without it.
    Texts that contain a special token's own string, and all texts of other
    kinds of tokenizer, are encoded whole.
    """

    def __init__(self, path: str):
        super().__init__()
        self.older: dict[str, bytes] = {}
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        parts = json.loads(self.tokenizer.to_str())
        before = parts["pre_tokenizer"] or {}
        self.by_piece = (
            before.get("type") == "ByteLevel"
            and before.get("use_regex", True)
            and not before.get("add_prefix_space")
            and parts["normalizer"] is None
            and parts["model"]["type"] == "BPE"
        )
        self.special = [x["content"] for x in parts["added_tokens"]]
        self.characters = byte_characters()
        self.space = self.characters[ord(" ")]
        if self.by_piece:
            # Each word comes here once, so the model's own memory of words would only cost time.
            model = {k: v for k, v in parts["model"].items() if k != "type" and v is not None}
            self.words = BPE(**model | {"merges": [tuple(x) for x in model["merges"]]}, cache_capacity=0)
        self.id_bytes = [i.to_bytes(4, "little") for i in range(self.tokenizer.get_vocab_size())]
        self.is_word = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏ]+").fullmatch

    def whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def __missing__(self, piece: str) -> bytes:
        ids = self.older.get(piece)
        if ids is None:
            ids = self.word(piece) if self.by_piece and self.is_word(piece) else self.whole(piece)
        if len(piece) <= LONGEST:
            self[piece] = ids
        return ids

    def word(self, word: str) -> bytes:
        """Ids of a word of Latin letters, with or without the space before it."""
        shown = word.replace(" ", self.space) if word.isascii() else word.encode().decode("latin-1").translate(self.characters)
        return b"".join([self.id_bytes[x.id] for x in self.words.tokenize(shown)])

    def encode_all(self, batch: pa.RecordBatch, column: str) -> list[bytes]:
        """Ids of each text in a column; null counts as empty."""
        texts = texts_of(batch, column)
        raw, offsets = flat_bytes(texts)
        if self.by_piece:
            starts = piece_starts(raw, offsets)
            for special in self.special:
                for i in np.flatnonzero(pc.match_substring(texts, special).to_numpy(zero_copy_only=False)):
                    starts[offsets[i] + 1 : offsets[i + 1]] = False
        else:
            starts = among(len(raw) + 1, *offsets)
        starts[-1] = True
        cuts = np.flatnonzero(starts)
        pieces = pa.Array.from_buffers(pa.large_string(), len(cuts) - 1, [None, pa.py_buffer(cuts), pa.py_buffer(raw)]).dictionary_encode()
        if len(self) > REMEMBERED:
            self.older = dict(self)
            self.clear()
        known = pa.array(list(map(self.__getitem__, pieces.dictionary.to_numpy(zero_copy_only=False))), pa.large_binary())
        ids, ends = flat_bytes(known.take(pieces.indices))
        ids, ends = ids.tobytes(), ends[np.searchsorted(cuts, offsets)].tolist()
        return [ids[a:b] for a, b in zip(ends, ends[1:])]

    def encode(self, text: str | None) -> bytes:
        """Ids of one text; null counts as empty."""
        return self.encode_all(pa.RecordBatch.from_arrays([pa.array([text], pa.string())], ["text"]), "text")[0]


@cache
def text_encoder(path: str) -> TextEncoder:
    """This process's encoder, which keeps what it remembers from one task to the next."""
    return TextEncoder(path)
