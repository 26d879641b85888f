"""Token ids of a corpus as flat binary files that a training job maps into memory.

A corpus is a folder of shards in ascending document order.  Each shard has
three little-endian files: ``*.tokens`` (unsigned ids, 16 bits wide where the
vocabulary allows it, else 32), ``*.offsets`` (64-bit positions of its documents in the shard, and
its end) and ``*.documents`` (64-bit document ids).  ``index.json`` lists the
shards with the number of ids before each, a prefix sum over the shards, so
that every document's place in the whole corpus is known.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.llm.encoding import text_encoder
from storepulse.llm.text import blocks

INDEX = "index.json"
#: Stands for a null document id in ``*.documents``.
NO_ID = np.iinfo(np.int64).min


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int) -> None:
    """Encode every whole ``text`` of ``docs`` and write the ids to ``folder`` in ascending ``doc_id`` order.

    ``end_id`` closes each document.  A null or empty text has that id alone.
    Rows without a ``doc_id`` come first; rows with equal ids follow each other
    by their text.  Other columns are not read.  An empty table gives an index
    without shards.  A task that is run twice writes new files; the index
    names those of the run that counted, and the others are removed.
    """
    size = vocabulary_size(tokenizer)
    width = "<u2" if max(size - 1, end_id) < 1 << 16 else "<u4"
    end = np.array([end_id], width).tobytes()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        name, encoder = f"shard-{uuid.uuid4().hex}", text_encoder(tokenizer)
        documents = tokens = 0
        first = None
        for block in blocks(batches, "text"):
            if first is None:
                first = block["part"][0].as_py()
                files = [store.open_output_stream(f"{path}/{name}.{x}") for x in ("tokens", "offsets", "documents")]
            ids = [np.frombuffer(x, "<u4").astype(width).tobytes() + end for x in encoder.encode_all(block, "text")]
            starts = np.cumsum([0, *(len(x) // len(end) for x in ids)]) + tokens
            files[0].write(b"".join(ids))
            files[1].write(starts[:-1].astype("<i8").tobytes())
            files[2].write(block["doc_id"].cast(pa.int64()).fill_null(NO_ID).to_numpy(zero_copy_only=False).astype("<i8").tobytes())
            documents, tokens = documents + len(ids), int(starts[-1])
        if first is not None:
            files[1].write(np.array([tokens], "<i8").tobytes())
            for file in files:
                file.close()
            yield pa.RecordBatch.from_pylist([{"part": first, "name": name, "documents": documents, "tokens": tokens}])

    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path)
    rows = (
        docs.select(F.col("doc_id").cast("long"), "text")
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
        .withColumn("part", F.spark_partition_id())
        .mapInArrow(write, "part long, name string, documents long, tokens long")
    )
    shards = sorted((x.asDict() for x in rows.collect()), key=lambda x: x["part"])
    before = accumulate((x["tokens"] for x in shards), initial=0)
    index = {"dtype": width, "shards": [{"name": x["name"], "documents": x["documents"], "tokens": x["tokens"], "base": b} for x, b in zip(shards, before)]}
    named = {x["name"] for x in shards}
    for file in store.get_file_info(fs.FileSelector(path)):
        if file.base_name.startswith("shard-") and file.base_name.split(".")[0] not in named:
            store.delete_file(file.path)
    with store.open_output_stream(f"{path}/{INDEX}") as out:
        out.write(json.dumps(index).encode())


def vocabulary_size(tokenizer: str) -> int:
    return text_encoder(tokenizer).tokenizer.get_vocab_size()


def mapped(store: fs.FileSystem, path: str, dtype: str) -> np.ndarray:
    """A file's values: mapped into memory where the file system is a local or mounted one, else read."""
    if isinstance(store, fs.LocalFileSystem):
        return np.memmap(path, dtype, "r")
    with store.open_input_file(path) as file:
        return np.frombuffer(file.read_buffer(), dtype)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document of a token folder: ``doc_id``, ``start`` (ids before it in the corpus), ``n_tokens``, ``ids``.

    ``ids`` holds little-endian unsigned 32-bit integers, whatever the files' width.
    """
    store, path = fs.FileSystem.from_uri(folder)
    with store.open_input_stream(f"{path}/{INDEX}") as file:
        index = json.loads(file.read())
    dtype = index["dtype"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        for shard in (x for batch in batches for x in batch.to_pylist()):
            tokens, offsets, documents = (mapped(store, f"{path}/{shard['name']}.{x}", t) for x, t in (("tokens", dtype), ("offsets", "<i8"), ("documents", "<i8")))
            for at in range(0, len(documents), 1000):
                own = documents[at : at + 1000]
                cut = offsets[at : at + len(own) + 1]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(own, mask=own == NO_ID),
                        pa.array(cut[:-1] + shard["base"]),
                        pa.array(np.diff(cut)),
                        pa.array([tokens[a:b].astype("<u4").tobytes() for a, b in zip(cut, cut[1:])], pa.binary()),
                    ],
                    ["doc_id", "start", "n_tokens", "ids"],
                )

    shards = index["shards"]
    rows = spark.createDataFrame([(x["name"], x["base"]) for x in shards], "name string, base long")
    return rows.repartition(max(1, len(shards))).mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")
