"""Token ids on disk, in patched frame-of-reference blocks.

The ids of all documents, in order of doc_id, are cut into blocks. A block stores
each id's distance from the block's least id in just enough bits for most of
them; the few that need more are completed from a list of exceptions. An index of
block starts lets a reader unpack only the blocks it needs.

The files are Parquet, so any store that Spark writes to can hold them. A row is a
chunk of whole documents: `task` and `first` (its place, counted in ids from the
task's first), `n_ids`, the `blocks` with their `block_starts` (byte offsets), and
the documents' `doc_ids` and `doc_tokens`.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from itertools import accumulate
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mise.llm.tokens import ID_BYTES, word_encoder

BLOCK_IDS = 4096
CHUNK_IDS = 1 << 20  # a chunk ends with the document that reaches this many
FITTING = 90  # percentile of the distances that the chosen width holds

_HEAD = struct.Struct("<IIBI")  # least id, ids, width in bits, exceptions

_CHUNK = pa.schema(
    [
        ("task", pa.int64()),
        ("first", pa.int64()),
        ("n_ids", pa.int64()),
        ("blocks", pa.binary()),
        ("block_starts", pa.list_(pa.int64())),
        ("doc_ids", pa.list_(pa.int64())),
        ("doc_tokens", pa.list_(pa.int64())),
    ]
)
_CHUNK_SQL = (
    "task long, first long, n_ids long, blocks binary, block_starts array<long>,"
    " doc_ids array<long>, doc_tokens array<long>"
)


def pack_block(ids: np.ndarray) -> bytes:
    """One block of at least one unsigned 32-bit id."""
    least = int(ids.min())
    distance = (ids - np.uint32(least)).astype("<u4")
    width = int(np.percentile(distance, FITTING, method="higher")).bit_length()
    far = np.flatnonzero(distance >> np.uint32(width)) if width < 32 else np.empty(0, "i8")
    low = distance.view("u1").reshape(-1, ID_BYTES)[:, : (width + 7) // 8]
    each = np.unpackbits(low, axis=1, bitorder="little")
    packed = np.packbits(each[:, :width], bitorder="little").tobytes()
    exceptions = far.astype("<u4").tobytes() + distance[far].tobytes()
    return _HEAD.pack(least, len(ids), width, len(far)) + packed + exceptions


def unpack_block(data: bytes | memoryview, at: int = 0) -> np.ndarray:
    """The ids of the block that starts at byte `at`."""
    least, n, width, n_far = _HEAD.unpack_from(data, at)
    at += _HEAD.size
    size = (n * width + 7) // 8
    near = np.frombuffer(data, "u1", size, at)
    each = np.unpackbits(near, count=n * width, bitorder="little").reshape(n, width)
    low = np.zeros((n, ID_BYTES), "u1")
    low[:, : (width + 7) // 8] = np.packbits(each, axis=1, bitorder="little")
    distance = low.view("<u4").ravel()
    places = np.frombuffer(data, "<u4", n_far, at + size)
    distance[places] = np.frombuffer(data, "<u4", n_far, at + size + ID_BYTES * n_far)
    return distance + np.uint32(least)


def _chunk(task: int, first: int, doc_ids: list, texts: list[bytes]) -> pa.RecordBatch:
    ids = np.frombuffer(b"".join(texts), "<u4")
    blocks = [pack_block(ids[i : i + BLOCK_IDS]) for i in range(0, len(ids), BLOCK_IDS)]
    starts = [0, *accumulate(map(len, blocks))][:-1]
    tokens = [len(t) // ID_BYTES for t in texts]
    row = task, first, len(ids), b"".join(blocks), starts, doc_ids, tokens
    return pa.record_batch([pa.array([v], f.type) for v, f in zip(row, _CHUNK)], schema=_CHUNK)


def write_ids(docs: DataFrame, folder: str, tokenizer: str, end_id: int) -> None:
    """Encode every text, append end_id, and write the ids in order of doc_id.

    A missing text counts as empty. Rows with equal doc_ids are stored one after
    the other, those without one come first. Other columns are ignored.
    """
    end = end_id.to_bytes(ID_BYTES, "little")

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task = word_encoder(tokenizer), TaskContext.get().partitionId()
        first, size, doc_ids, texts = 0, 0, [], []
        for batch in batches:
            for doc_id, ids in zip(batch.column(0).to_pylist(), encoder.encode_all(batch.column(1))):
                doc_ids.append(doc_id)
                texts.append(ids + end)
                size += len(texts[-1]) // ID_BYTES
                if size >= CHUNK_IDS:
                    yield _chunk(task, first, doc_ids, texts)
                    first, size, doc_ids, texts = first + size, 0, [], []
        if texts:
            yield _chunk(task, first, doc_ids, texts)

    # the row number only spreads rows that share a doc_id over several tasks
    order = ["doc_id", "_row"]
    rows = docs.select(F.col("doc_id").cast("long"), "text", F.monotonically_increasing_id().alias("_row"))
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order).drop("_row")
    ordered.mapInArrow(chunks, _CHUNK_SQL).write.parquet(folder)


def read_ids(spark: SparkSession, folder: str, keep_ids: bool = False) -> DataFrame:
    """One row per document of the files: doc_id, start (ids of all documents
    before it), n_tokens, ids_crc32, and with keep_ids the ids themselves."""

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = np.concatenate([unpack_block(row["blocks"], at) for at in row["block_starts"]])
                ends = np.cumsum(row["doc_tokens"])
                texts = [t.astype("<u4").tobytes() for t in np.split(ids, ends[:-1])]
                columns = {
                    "task": pa.array([row["task"]] * len(texts), pa.int64()),
                    "doc_id": pa.array(row["doc_ids"], pa.int64()),
                    "start": pa.array(row["first"] + ends - row["doc_tokens"], pa.int64()),
                    "n_tokens": pa.array(row["doc_tokens"], pa.int64()),
                    "ids_crc32": pa.array(map(crc32, texts), pa.int64()),
                }
                if keep_ids:
                    columns["ids"] = pa.array(texts, pa.binary())
                yield pa.record_batch(list(columns.values()), names=list(columns))

    chunks = spark.read.schema(_CHUNK_SQL).parquet(folder)
    schema = "task long, doc_id long, start long, n_tokens long, ids_crc32 long"
    docs = chunks.mapInArrow(documents, schema + (", ids binary" if keep_ids else ""))
    # one row per task that wrote the files
    earlier = Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = (
        chunks.groupBy("task")
        .agg(F.sum("n_ids").alias("_n"))
        .select("task", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    )
    return docs.join(before, "task").withColumn("start", F.col("start") + F.col("_before")).drop("task", "_before")
