"""Packing of tokenised documents into training sequences, by harmonic classes.

A sequence of `capacity` tokens is thought of as k equal places, for every k. A
document's pieces each belong to the class whose place they almost fill, and k
pieces of a class make a sequence. Which sequence a piece joins follows from its
rank in the class, so workers fill sequences without knowing of each other. A
text longer than its best place is cut, so places are filled to within SLACK.

Sequences are numbered by their first pieces, in the order of the documents. So a
mixture of sources stays one: up to any sequence, what is packed differs from the
documents up to there by at most one sequence per class.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from zlib import crc32

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mise.llm.shared import running_total, staged
from mise.llm.tokens import ID_BYTES, word_encoder

SLACK = 1 / 32  # the part of its place that a piece may leave empty
HELD_BYTES = 4 << 20  # about as much text or ids a worker holds at once

_PIECE = pa.schema(
    [
        ("_row", pa.int64()),
        ("doc_id", pa.int64()),
        ("start", pa.int64()),
        ("length", pa.int64()),
        ("ids_crc32", pa.int64()),
        ("doc_tokens", pa.int64()),
        ("place", pa.int32()),
        ("ids", pa.binary()),
    ]
)


def places(capacity: int) -> list[int]:
    """The sizes of the places, ascending: capacity // k for every k."""
    return sorted({capacity // k for k in range(1, capacity + 1)})


def cut(length: int, sizes: list[int]) -> Iterator[tuple[int, int]]:
    """Cut a document of `length` tokens: (piece length, place size) in order."""
    while length >= sizes[-1]:
        yield sizes[-1], sizes[-1]
        length -= sizes[-1]
    while length:
        place = sizes[bisect_left(sizes, length)]
        if place - length > place * SLACK:
            place = sizes[bisect_right(sizes, length) - 1]
        piece = min(place, length)
        yield piece, place
        length -= piece


def cut_documents(
    docs: DataFrame, tokenizer: str, end_id: int, capacity: int, keep_ids: bool
) -> DataFrame:
    """The pieces of every document (_row, doc_id, text), end_id appended to its ids."""
    end = end_id.to_bytes(ID_BYTES, "little")
    sizes = places(capacity)
    schema = _PIECE if keep_ids else _PIECE.remove(_PIECE.get_field_index("ids"))

    def passed_on(rows: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*rows)) or [()] * len(schema)
        return pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer)
        for batch in batches:
            rows, held = [], 0
            texts = encoder.encode_all(batch.column(2), HELD_BYTES)
            for row, doc_id, ids in zip(*(c.to_pylist() for c in batch.columns[:2]), texts):
                ids += end
                total, start = len(ids) // ID_BYTES, 0
                for length, place in cut(total, sizes):
                    part = ids[start * ID_BYTES : (start + length) * ID_BYTES]
                    rows.append((row, doc_id, start, length, crc32(part), total, place, part)[: len(schema)])
                    start += length
                held += len(ids)
                if held >= HELD_BYTES:
                    yield passed_on(rows)
                    rows, held = [], 0
            yield passed_on(rows)

    spark_schema = "_row long, doc_id long, start long, length long, ids_crc32 long, doc_tokens long, place int"
    return docs.select("_row", F.col("doc_id").cast("long"), "text").mapInArrow(
        pieces, spark_schema + (", ids binary" if keep_ids else "")
    )


def _first_fit(capacity: int):
    def fill(pieces: pd.DataFrame) -> pd.DataFrame:
        pieces = pieces.sort_values(["length", "_row", "start"], ascending=[False, True, True])
        free: list[int] = []
        chosen = []
        for length in pieces["length"]:
            at = next((i for i, room in enumerate(free) if room >= length), len(free))
            if at == len(free):
                free.append(capacity)
            free[at] -= length
            chosen.append(at)
        return pieces[["_row", "start"]].assign(_nth=chosen)

    return fill


def pack(
    docs: DataFrame,
    tokenizer: str,
    end_id: int,
    capacity: int = 4096,
    keep_ids: bool = False,
    order: Column | None = None,
) -> DataFrame:
    """Pack all documents (doc_id, text) into sequences of at most capacity tokens.

    One row per piece: doc_id, start (the document's ids before it), length,
    ids_crc32, doc_tokens, sequence_id (from 0), offset in the sequence, and with
    keep_ids the ids as little-endian unsigned 32-bit integers. order is a number by
    `with_file_row` that gives the documents' order; without it, they are taken as
    Spark reads them. An empty or missing text is its end id alone; rows with equal
    or missing doc_ids are documents of their own; other columns are ignored; no
    documents give no rows.
    """
    row = F.monotonically_increasing_id() if order is None else order
    numbered = docs.select(row.alias("_row"), "doc_id", "text")
    rows = staged(cut_documents(numbered, tokenizer, end_id, capacity, keep_ids), "pieces")
    in_order = ["_row", "start"]
    # at most one row per place size, of which there are under 2 * sqrt(capacity)
    fits = F.floor(F.lit(capacity) / F.col("place"))
    classes = rows.groupBy("place").agg(F.count("*").alias("_pieces")).withColumn("_fits", fits)
    classes = classes.withColumn("_in_full", F.col("_pieces") - F.col("_pieces") % F.col("_fits"))
    # ids are the bulk of a piece, so they wait in the staged table until all is placed
    ranked = running_total(rows.drop("ids"), ["place"], F.lit(1), "_rank", in_order).join(F.broadcast(classes), "place")
    whole = ranked.where("_rank < _in_full").withColumn("_nth", F.floor(F.col("_rank") / F.col("_fits")))
    # What a class has over is less than one sequence, so these pieces are few
    # whatever the corpus holds; they are put together by first fit, as place 0.
    over = ranked.where("_rank >= _in_full")
    bins = over.select(*in_order, "length").groupBy().applyInPandas(
        _first_fit(capacity), "_row long, start long, _nth long"
    )
    rest = over.join(bins, in_order).withColumn("place", F.lit(0))
    pieces = whole.unionByName(rest)
    sequence = ["place", "_nth"]
    firsts = pieces.groupBy(*sequence).agg(F.min(F.struct(*in_order)).alias("first"))
    firsts = staged(firsts.select(*sequence, "first.*"), "sequences")
    ids = running_total(firsts, [], F.lit(1), "sequence_id", in_order).select(*sequence, "sequence_id")
    before = Window.partitionBy(*sequence).orderBy(*in_order).rowsBetween(Window.unboundedPreceding, -1)
    placed = pieces.join(ids, sequence).withColumns(
        {
            "sequence_id": F.col("sequence_id").cast("long"),
            "offset": F.coalesce(F.sum("length").over(before), F.lit(0)),
        }
    )
    columns = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    if keep_ids:
        return placed.join(rows.select(*in_order, "ids"), in_order).select(*columns, "ids")
    return placed.select(*columns)
