"""From raw documents to packed training sequences.

Every stage reads what the one before it wrote, and first discards the tables that the
one before it staged. All but the last return the columns of `documents`; the last
returns the packed pieces.

Documents that are missing, empty or short fail the quality rules. Of equal or nearly
equal documents one stays. Repeated rows are copies, and missing ids or sources change
nothing. Texts of any length are used whole. Columns that the table has besides its own
are kept up to the last stage. No documents give no pieces.
"""

from __future__ import annotations

from collections.abc import Callable
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mise.llm import exact_copies, mixing, near_copies, packing, queries, rules
from mise.llm.shared import StagedTables, shared_folder, stored, with_file_row

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

# tables that this thread's last stage staged
_left: ContextVar[StagedTables | None] = ContextVar("left", default=None)


def stage(work: Stage) -> Stage:
    """A stage that first discards what the one before it staged; its result has been
    written by then."""

    @wraps(work)
    def after_last(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
        if last := _left.get():
            last.discard(spark)
        tables = StagedTables()
        _left.set(tables)
        with tables.collect():
            return work(spark, docs, tables_dir)

    return after_last


@stage
def quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality policy."""
    judged = rules.with_ledger(docs, name="_ledger")
    return judged.where(rules.passes(F.col("_ledger.failures"), queries.POLICY)).drop("_ledger")


@stage
def exact_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_copies.without_copies(docs)


@stage
def near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each class of near duplicates."""
    return near_copies.without_near_copies(docs)


@stage
def mixture(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents in the order of the source mixture."""
    return mixing.mixed(docs, mixing.natural_weights(docs, queries.BALANCE))


@stage
def sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The pieces of the documents with their token ids, packed into sequences of 4096
    tokens that keep the order of the mixture."""
    tokenizer = queries.tokenizer_file("word_bpe_49k.json")
    return packing.pack(with_file_row(docs, "_turn"), tokenizer, end_id=2, keep_ids=True, order=F.col("_turn"))


STAGES = [
    ("quality rules", quality),
    ("exact duplicates", exact_duplicates),
    ("near duplicates", near_duplicates),
    ("source mixture", mixture),
    ("packed sequences", sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents of tables_dir."""
    docs = queries.documents(spark, tables_dir)
    for name, work in STAGES:
        docs = stored(work(spark, docs, tables_dir), shared_folder(spark, name.replace(" ", "-")))
    return docs
