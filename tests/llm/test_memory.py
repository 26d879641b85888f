"""What a finished task leaves in the memory of a Python worker."""

from __future__ import annotations

import ctypes
import os
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from storepulse.llm.near_duplicates import described
from storepulse.llm.packing import token_pieces
from storepulse.llm.tokenizer_alignment import align_tokenizers
from storepulse.llm.toxicity import InsultModel, drop_toxic


def megabytes_held() -> float:
    return int(re.search(r"Pss_Anon:\s+(\d+)", Path("/proc/self/smaps_rollup").read_text())[1]) / 1024


@pytest.mark.parametrize("operator", ["toxicity", "near duplicates", "packing"])
def test_a_finished_task_keeps_no_spare_arrow_memory(no_docs, tokenizers_dir, monkeypatch, operator):
    # The function that a Python worker runs is run here instead.
    monkeypatch.setattr(type(no_docs), "mapInArrow", lambda self, run, schema: run)
    run = {
        "toxicity": lambda: drop_toxic(no_docs.select("doc_id", "text"), InsultModel(np.zeros(1 << 16))),
        "near duplicates": lambda: described(no_docs),
        "packing": lambda: token_pieces(no_docs, os.path.join(tokenizers_dir, "byte_bpe_50k.json"), end_id=0, capacity=2048),
    }[operator]()

    def batches():
        for start in range(0, 8000, 4000):
            # Texts made up for the test.
            texts = [" ".join(f"word{(i * 31 + k) % 5000}" for k in range(500)) for i in range(start, start + 4000)]
            yield pa.RecordBatch.from_arrays([pa.array(range(start, start + 4000)), pa.array(texts)], ["doc_id", "text"])

    pa.default_memory_pool().release_unused()
    assert sum(1 for _ in run(batches())) > 1
    left = megabytes_held()
    pa.default_memory_pool().release_unused()
    assert left - megabytes_held() < 8


def test_a_finished_alignment_keeps_no_spare_memory(no_docs, tokenizers_dir, monkeypatch):
    # The function that a Python worker runs is run here instead.
    monkeypatch.setattr(type(no_docs), "mapInArrow", lambda self, run, schema: run)
    run = align_tokenizers(no_docs, *(os.path.join(tokenizers_dir, x) for x in ("byte_bpe_50k.json", "piece_bpe_32k.model")))

    def batches():
        # The last batch is small, as its result is still in use when the task ends.
        for rows in (4000, 4000, 1):
            # Texts made up for the test.
            texts = [" ".join(f"word{(i * 31 + k) % 5000}" for k in range(500)) for i in range(rows)]
            yield pa.RecordBatch.from_arrays([pa.array(range(rows)), pa.array(range(rows)), pa.array(texts)], ["row", "doc_id", "text"])

    def release():
        pa.default_memory_pool().release_unused()
        ctypes.CDLL(None).malloc_trim(0)

    release()
    assert sum(1 for _ in run(batches())) > 1
    left = megabytes_held()
    release()
    assert left - megabytes_held() < 8
