"""The corpus operators over the tables `documents` and `pages`.

Each query takes (spark, tables_dir), reads its whole table and returns one row per
document, page or piece. Tokenizer files are found in the folder that the
environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mise.llm import (
    exact_copies,
    id_files,
    languages,
    lengths,
    main_text,
    mixing,
    near_copies,
    packing,
    rules,
    search,
    shards,
)
from mise.llm.shared import shared_folder

SHARDS = 24
POLICY = "2024-1"
BALANCE = 0.7  # sources weigh as their size to this power: small ones gain


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document its class of near duplicates and how many it is linked to."""
    return near_copies.find_near_copies(documents(spark, tables_dir))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per piece of a document its place in the training sequences of 4096 tokens."""
    return packing.pack(documents(spark, tables_dir), tokenizer_file("word_bpe_49k.json"), end_id=2)


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document its shard; the law is that the key and the shard count decide."""
    placed = shards.assign_shards(documents(spark, tables_dir), [1.0] * SHARDS)
    return placed.withColumn("law", F.lit("key"))


def token_id_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document what the token-id files hold, after writing and reading them."""
    folder = shared_folder(spark, "token-ids")
    id_files.write_ids(documents(spark, tables_dir), folder, tokenizer_file("byte_bpe_50k.json"), end_id=0)
    return id_files.read_ids(spark, folder)


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document the copy that stays and the size of its group."""
    return exact_copies.find_copies(documents(spark, tables_dir))


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document its turn in a mixture that favours small sources."""
    docs = documents(spark, tables_dir)
    return mixing.schedule(docs, mixing.natural_weights(docs, BALANCE))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per web page its main text."""
    return main_text.extract_main_text(spark.read.parquet(f"{tables_dir}/pages.parquet"))


def token_lengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per encoded length the documents and what a context limit of it would keep."""
    counts = lengths.token_counts(documents(spark, tables_dir), tokenizer_file("byte_bpe_50k.json"))
    return lengths.length_histogram(counts)


def quality_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document its measurements, failed rules and whether the policy keeps it."""
    failures = F.col("ledger.failures")
    return rules.with_ledger(documents(spark, tables_dir).select("doc_id", "text")).select(
        "doc_id",
        "ledger.*",
        (~rules.passes(failures, "base")).alias("base_failed"),
        rules.passes(failures, POLICY).alias("kept"),
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document its language, by a network that learned from the labels of four
    fifths of the documents; the others are held out to measure it."""
    docs = documents(spark, tables_dir).select("doc_id", "text", "lang")
    fifth = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    docs = docs.withColumn("held_out", F.coalesce(fifth, F.lit(True)))
    net = languages.fit(docs.where("NOT held_out"))
    return languages.identify(docs, net).select("doc_id", "held_out", "lang_pred", "score")


def benchmark_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per benchmark item the 20 documents that are most like it in words."""
    return search.search(documents(spark, tables_dir), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
