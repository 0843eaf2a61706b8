"""Exact token counts of a corpus, as a histogram of encoded lengths.

The corpus is encoded once. The histogram has a row per length that occurs, so it
stays small however many documents there are, and sums over its ends answer how
many tokens there are in all, where the quantiles lie, and how many tokens any
context limit would keep.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mise.llm.tokens import ID_BYTES, word_encoder


def token_counts(docs: DataFrame, tokenizer: str, text: str = "text") -> DataFrame:
    """Column n_tokens, one row per document; an empty or missing text has 0."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer)
        for batch in batches:
            counts = [len(ids) // ID_BYTES for ids in encoder.encode_all(batch.column(0))]
            yield pa.record_batch([pa.array(counts, pa.int64())], names=["n_tokens"])

    return docs.select(text).mapInArrow(count, "n_tokens long")


def length_histogram(counts: DataFrame, length: str = "n_tokens") -> DataFrame:
    """One row per length that occurs, with what a context limit of it would mean.

    n_docs have the length and docs_longer exceed it; kept_tokens is what remains
    if every longer document is cut to it, lost_tokens what is cut off, and
    share_not_longer the share of documents it holds whole. Missing lengths are
    ignored; no documents give no rows.
    """
    per_length = (
        counts.where(F.col(length).isNotNull())
        .groupBy(F.col(length).cast("long").alias("n_tokens"))
        .agg(F.count("*").alias("n_docs"))
    )
    # the window's rows are the distinct lengths, not the documents
    longer = Window.orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    tokens = F.col("n_tokens") * F.col("n_docs")
    summed = per_length.select(
        "n_tokens",
        "n_docs",
        F.coalesce(F.sum("n_docs").over(longer), F.lit(0)).alias("docs_longer"),
        F.coalesce(F.sum(tokens).over(longer), F.lit(0)).alias("_tokens_longer"),
        F.sum("n_docs").over(everything).alias("_docs"),
        F.sum(tokens).over(everything).alias("_tokens"),
    )
    lost = F.col("_tokens_longer") - F.col("n_tokens") * F.col("docs_longer")
    return summed.select(
        "n_tokens",
        "n_docs",
        "docs_longer",
        (F.col("_tokens") - lost).alias("kept_tokens"),
        lost.alias("lost_tokens"),
        (1 - F.col("docs_longer") / F.col("_docs")).alias("share_not_longer"),
    )


def at_limits(histogram: DataFrame, limits: Iterable[int]) -> DataFrame:
    """Per context limit, of any value: docs_longer, kept_tokens and lost_tokens."""
    each = F.explode(F.array(*[F.lit(n).cast("long") for n in sorted(set(limits))]))
    over = F.greatest(F.col("n_tokens") - F.col("context_limit"), F.lit(0))
    return (
        histogram.select("n_tokens", "n_docs", each.alias("context_limit"))
        .groupBy("context_limit")
        .agg(
            F.sum(F.when(over > 0, F.col("n_docs")).otherwise(0)).alias("docs_longer"),
            F.sum((F.col("n_tokens") - over) * F.col("n_docs")).alias("kept_tokens"),
            F.sum(over * F.col("n_docs")).alias("lost_tokens"),
        )
    )
