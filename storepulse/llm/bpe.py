"""Byte-pair encoding and decoding by merge rounds over flat arrays.

The symbols of many words lie in one array.  Each round looks up every pair of
neighbours in a sorted table of pair keys, finds each word's pair of lowest
rank and joins it wherever it occurs in the word.  A merge can only form pairs
of higher rank, so joining all occurrences at once gives the same symbols as
joining them one by one.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from storepulse.llm.encoding import byte_characters
from storepulse.llm.text import blocks, texts_of

#: Chunks of text that one task remembers before it starts afresh.
REMEMBERED = 300_000
#: White space as Unicode defines it; Python's own class also has the separators U+001C to U+001F.
SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: No pair has this rank.
NEVER = np.iinfo(np.int64).max


class Merges:
    """A vocabulary of merges, with word encoding in rounds."""

    def __init__(self, vocabulary: dict[str, int], merges: list[list[str]], word_end: str):
        known = [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in merges]
        left, right, joined = (np.array(x, np.int64) for x in zip(*known))
        keys = left << 32 | right
        # A pair that is listed twice keeps its last rank, as a table filled in order would.
        _, last = np.unique(keys[::-1], return_index=True)
        at = len(keys) - 1 - last
        self.keys, self.ranks, self.joined = keys[at], at, joined[at]
        letters = byte_characters()
        self.inner = np.array([vocabulary[letters[b]] for b in range(256)], np.int64)
        self.final = np.array([vocabulary[letters[b] + word_end] for b in range(256)], np.int64)

    def encode(self, words: list[bytes]) -> list[list[int]]:
        """Ids of each word, given as its bytes; no word is empty."""
        lengths = np.array([len(x) for x in words], np.int64)
        raw = np.frombuffer(b"".join(words), np.uint8)
        symbols = self.inner[raw]
        ends = np.cumsum(lengths) - 1
        symbols[ends] = self.final[raw[ends]]
        owner = np.repeat(np.arange(len(words)), lengths)
        done_symbols, done_owners = [], []
        while len(symbols):
            ranks, joined = self.pairs(symbols, owner)
            starts = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
            lowest = np.minimum.reduceat(ranks, starts)
            sizes = np.diff(np.r_[starts, len(symbols)])
            active = np.repeat(lowest != NEVER, sizes)
            done_symbols.append(symbols[~active])
            done_owners.append(owner[~active])
            chosen = (ranks == np.repeat(lowest, sizes))[active]
            symbols, owner, joined = symbols[active], owner[active], joined[active]
            # Of overlapping occurrences, as in "aaa", the first, third and so on are joined.
            place = np.flatnonzero(chosen)
            fresh = np.r_[True, np.diff(place) > 1] if len(place) else np.zeros(0, bool)
            run_start = place[np.flatnonzero(fresh)][np.cumsum(fresh) - 1] if len(place) else place
            place = place[(place - run_start) % 2 == 0]
            symbols[place] = joined[place]
            keep = np.ones(len(symbols), bool)
            keep[place + 1] = False
            symbols, owner = symbols[keep], owner[keep]
        symbols, owner = np.concatenate(done_symbols), np.concatenate(done_owners)
        order = np.argsort(owner, kind="stable")
        cuts = np.cumsum(np.bincount(owner, minlength=len(words)))
        flat = symbols[order].tolist()
        return [flat[a:b] for a, b in zip([0, *cuts[:-1].tolist()], cuts.tolist())]

    def pairs(self, symbols: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and result of joining each symbol with the next one of its word."""
        keys = symbols << 32
        keys[:-1] |= symbols[1:]
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        found = self.keys[at] == keys
        found[:-1] &= owner[1:] == owner[:-1]
        found[-1:] = False
        return np.where(found, self.ranks[at], NEVER), self.joined[at]


class WordTokenizer:
    """A lower-casing tokenizer with word ends, read from its public vocabulary file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            parts = json.load(file)
        model = parts["model"]
        self.merges = Merges(model["vocab"], model["merges"], model["end_of_word_suffix"])
        self.special = {x["content"]: x["id"] for x in parts["added_tokens"]}
        split = parts["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.words = regex.compile(split.replace(r"\s", SPACE)).findall
        self.cut = re.compile("(" + "|".join(map(re.escape, self.special)) + ")").split
        tokens = {i: x for x, i in model["vocab"].items()} | {i: x for x, i in self.special.items()}
        self.tokens = pa.array([tokens.get(i) for i in range(max(tokens) + 1)], pa.string())
        self.chunks: dict[str, bytes] = {}

    def parts(self, chunk: str) -> list[int | bytes]:
        """A chunk's special ids, and its words as bytes."""
        found: list[int | bytes] = []
        for piece in self.cut(chunk):
            if piece in self.special:
                found.append(self.special[piece])
            elif piece:
                # Each letter is lowered by itself: a sigma at a word's end stays an ordinary one.
                lowered = unicodedata.normalize("NFC", piece).replace("Σ", "σ").lower()
                found += [x.encode() for x in self.words(lowered)]
        return found

    def learn(self, chunks: Iterable[str]) -> None:
        """Encode chunks that are not remembered yet, all in the same rounds."""
        found = {x: self.parts(x) for x in chunks}
        words = list({y for x in found.values() for y in x if isinstance(y, bytes)})
        ids = dict(zip(words, self.merges.encode(words))) if words else {}
        for chunk, parts in found.items():
            self.chunks[chunk] = np.array([i for x in parts for i in (ids[x] if isinstance(x, bytes) else (x,))], np.int32).tobytes()

    def encode(self, texts: list[str]) -> pa.LargeListArray:
        """Ids of each text.  No word crosses a space or line break, so what lies between them is encoded once."""
        split = [x.replace("\n", " ").split(" ") for x in texts]
        if len(self.chunks) > REMEMBERED:
            self.chunks.clear()
        self.learn(set().union(*split) - self.chunks.keys())
        ids = [b"".join(map(self.chunks.__getitem__, x)) for x in split]
        offsets = np.cumsum([0, *(len(x) // 4 for x in ids)])
        return pa.LargeListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(ids), np.int32)))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Each row's tokens joined by spaces, special ones too; null ids give an empty text."""
        offsets = np.r_[0, np.cumsum(pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False))]
        tokens = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), self.tokens.take(ids.flatten()))
        return pc.binary_join(tokens, " ")


@cache
def word_tokenizer(path: str) -> WordTokenizer:
    """This process's tokenizer, which keeps what it remembers from one task to the next."""
    return WordTokenizer(path)


def encode_texts(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Replace ``text`` by ``ids``, the tokens of the whole text, next to ``doc_id``.

    A null or empty text has no ids.  Rows stay as they are, repeated ones and
    those without a ``doc_id`` too; other columns are not read.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = word_tokenizer(tokenizer)
        for block in blocks(batches, "text"):
            ids = known.encode(texts_of(block, "text").to_pylist())
            yield pa.RecordBatch.from_arrays([block["doc_id"], ids.cast(pa.list_(pa.int32()))], ["doc_id", "ids"])

    schema = StructType([docs.schema["doc_id"], StructField("ids", ArrayType(IntegerType()))])
    return docs.select("doc_id", "text").mapInArrow(encode, schema)


def decode_ids(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """Add ``decoded``, the tokens of ``ids`` joined by spaces, to ``doc_id`` and ``ids``.  Null ids give an empty text."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = word_tokenizer(tokenizer)
        for batch in batches:
            for at in range(0, len(batch), 500):
                block = batch.slice(at, 500)
                yield pa.RecordBatch.from_arrays([block["doc_id"], block["ids"], known.decode(block["ids"]).cast(pa.string())], ["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, StructType([*encoded.select("doc_id", "ids").schema, StructField("decoded", StringType())]))
