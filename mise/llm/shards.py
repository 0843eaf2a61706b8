"""Shards of a corpus by rendezvous hashing of stable record keys.

Every shard draws a score for the record's key, scaled by the shard's weight, and
the highest score takes the record. The choice depends on the key and the shards
alone: a further shard takes records only into itself, and a removed one gives
its records to the others in proportion to their weights.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mise.llm.shared import running_total, staged, with_row


def _score(key: Column, shard: int, weight: float) -> Column:
    draw = F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11)
    uniform = (draw + F.lit(0.5)) / F.lit(float(1 << 53))  # strictly between 0 and 1
    return F.struct((-F.lit(float(weight)) / F.log(uniform)).alias("score"), F.lit(shard).alias("shard"))


def shard_of(key: Column, weights: Sequence[float]) -> Column:
    """The shard, 0 to len(weights) - 1, of a key; null keys share one shard."""
    scores = [_score(key, i, w) for i, w in enumerate(weights)]
    best = F.greatest(*scores) if len(scores) > 1 else scores[0]
    return best["shard"]


def assign_shards(
    docs: DataFrame, weights: Sequence[float], key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """One row per document: key, size, text_crc32, shard, slot and grown_shard.

    size is the text's UTF-8 bytes plus 8 for the key. slot numbers the rows of a
    shard from 0. grown_shard is the shard if one more, of mean weight, existed.
    A missing text counts as empty; rows with equal keys share a shard and get
    slots of their own; other columns are ignored; no documents give no rows.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    grown = [*weights, sum(weights) / len(weights)]
    placed = docs.select(
        F.col(key),
        (F.octet_length(body) + F.lit(8)).cast("long").alias("size"),
        F.crc32(body).alias("text_crc32"),
        shard_of(F.col(key), weights).alias("shard"),
        shard_of(F.col(key), grown).alias("grown_shard"),
    )
    rows = staged(with_row(placed), "shards")
    return running_total(rows, ["shard"], F.lit(1), "slot").select(
        key, "size", "text_crc32", "shard", F.col("slot").cast("long").alias("slot"), "grown_shard"
    )


def write_shards(docs: DataFrame, folder: str, weights: Sequence[float], key: str = "doc_id") -> None:
    """The documents themselves, in one subfolder `shard=<n>` per shard."""
    docs.withColumn("shard", shard_of(F.col(key), weights)).write.partitionBy("shard").parquet(folder)
