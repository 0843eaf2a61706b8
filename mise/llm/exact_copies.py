"""Exact duplicates, found with an extendible-hash index of whole texts.

Texts are equal when they differ in white space only. The index is a directory of
buckets: a bucket holds the texts whose hash starts with its bits, and a bucket
that would grow too large is split by one more bit, which doubles the directory
where needed. Each task owns a range of buckets and writes it to a folder of its
own. It compares the texts of a bucket that share a hash byte by byte, so a
collision never merges different texts.

An index folder holds the directory (`directory`: prefix, bucket, owner) and the
buckets (`buckets/owner=N`), so documents that arrive later are looked up in it
without the ones it was built from.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mise.llm.shared import staged, staging_folder, with_row

WHITE_SPACE = "[\\x20\\x09-\\x0D]+"
BUCKET_TEXTS = 4_096
MAX_DEPTH = 20  # bits the directory tells apart; beyond them buckets just grow
OWNER_CHARS = 1 << 28  # text that one task owns; less if there are cores for more tasks

_TEXTS = "owner int, bucket long, hash long, body string, n_rows long, n_chars long, doc_id long, row long"
_INDEX = "owner int, bucket long, hash long, text_sha256 string, group_size long, keep_id long, keep_row long"
_TEXTS_ARROW = pa.schema(
    [("owner", pa.int32()), ("bucket", pa.int64()), ("hash", pa.int64()), ("body", pa.string())]
    + [(n, pa.int64()) for n in ("n_rows", "n_chars", "doc_id", "row")]
)


def directory(counts: np.ndarray, bucket_texts: int) -> np.ndarray:
    """The bucket of every hash prefix, from the texts counted per prefix.

    Starts with one bucket; one that holds more than bucket_texts is split in two
    by its next bit until it fits or has no further bit.
    """
    buckets = np.zeros(len(counts), "i8")
    todo, found = [(0, len(counts))], 0
    while todo:
        low, high = todo.pop()
        if counts[low:high].sum() > bucket_texts and high - low > 1:
            middle = (low + high) // 2
            todo += [(middle, high), (low, middle)]
        else:
            buckets[low:high] = found
            found += 1
    return buckets


def owners(buckets: np.ndarray, counts: np.ndarray, n_owners: int) -> np.ndarray:
    """The task that owns each hash prefix: whole buckets, in ranges of about as many texts."""
    before = np.cumsum(counts) - counts
    first = np.searchsorted(buckets, buckets)  # the first prefix of the same bucket
    return before[first] * n_owners // max(int(counts.sum()), 1)


def _rank(n_chars: int, doc_id: int | None, row: int) -> tuple:
    """Sorts the row that stays first: longest text, least id, first in the files."""
    return -n_chars, doc_id is None, doc_id or 0, row


def _local_texts(buckets: np.ndarray, owner: np.ndarray):
    """Each batch's copies as one row, so that a text which fills a third of the
    corpus travels once per batch, with the text's bucket and the task that owns it."""
    shift = 64 - (len(buckets).bit_length() - 1)

    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts: dict[tuple[int, str], list] = {}
            for key, body, n_chars, doc_id, row in zip(*(c.to_pylist() for c in batch.columns)):
                known = texts.setdefault((key, body), [0, n_chars, doc_id, row])
                known[0] += 1
                known[1:] = min(known[1:], [n_chars, doc_id, row], key=lambda r: _rank(*r))
            prefixes = [(key % (1 << 64)) >> shift for key, _ in texts]
            rows = [
                (owner[at], buckets[at], key, body, *known)
                for at, ((key, body), known) in zip(prefixes, texts.items())
            ]
            columns = list(zip(*rows)) or [()] * len(_TEXTS_ARROW)
            yield pa.record_batch(
                [pa.array(c, f.type) for c, f in zip(columns, _TEXTS_ARROW)], schema=_TEXTS_ARROW
            )

    return combine


def _owned_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The index entries of texts that arrive in order of their hash."""
    names = [c.split()[0] for c in _INDEX.split(", ")]
    kinds = [pa.int32(), pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.int64()]

    def entries(key: tuple[int, int, int] | None, chain: dict[str, list]) -> list[tuple]:
        return [(*key, sha256(b.encode()).hexdigest(), n, i, r) for b, (n, _, i, r) in chain.items()]

    key, chain = None, {}  # texts that share the current owner, bucket and hash
    for batch in batches:
        done = []
        for *new_key, body, n_rows, n_chars, doc_id, row in zip(*(c.to_pylist() for c in batch.columns)):
            if new_key != key:
                done += entries(key, chain)
                key, chain = new_key, {}
            known = chain.setdefault(body, [0, n_chars, doc_id, row])  # compares whole texts
            known[0] += n_rows
            known[1:] = min(known[1:], [n_chars, doc_id, row], key=lambda r: _rank(*r))
        if done:
            yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*done), kinds)], names=names)
    if chain:
        last = entries(key, chain)
        yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*last), kinds)], names=names)


def _hashed(docs: DataFrame, text: str, doc_id: str, *columns: Column) -> DataFrame:
    """Per document what the index needs to know of it, after the given columns."""
    body = F.coalesce(F.col(text), F.lit(""))
    plain = F.regexp_replace(body, WHITE_SPACE, "")
    rows = docs.select(
        *columns,
        F.col(doc_id).cast("long").alias("doc_id"),
        F.length(body).cast("long").alias("n_chars"),
        plain.alias("plain"),
    )
    return rows.withColumns({"hash": F.xxhash64("plain"), "text_sha256": F.sha2("plain", 256)}).drop("plain")


def _prepared(docs: DataFrame, text: str, doc_id: str) -> DataFrame:
    """Every document as it came, boxed, with what the index needs to know of it."""
    return staged(with_row(_hashed(docs, text, doc_id, F.struct("*").alias("doc")), "row"), "texts")


def _prefix(depth: int) -> Column:
    return F.shiftrightunsigned("hash", 64 - depth).alias("prefix")


def _entries(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_INDEX).parquet(f"{folder}/buckets")


def _build(rows: DataFrame, text: str, folder: str, bucket_texts: int) -> DataFrame:
    """Write the index of prepared documents; returns its entries, one per different text."""
    spark = rows.sparkSession
    n_rows, n_chars = rows.agg(F.count("*"), F.coalesce(F.sum("n_chars"), F.lit(0))).first()
    depth = min(MAX_DEPTH, 2 + (n_rows // bucket_texts).bit_length())
    per_prefix = rows.groupBy(_prefix(depth)).agg(F.count_distinct("hash").alias("n")).toArrow()
    counts = np.zeros(1 << depth, "i8")  # at most 2 ** MAX_DEPTH numbers
    counts[per_prefix["prefix"].to_numpy()] = per_prefix["n"].to_numpy()
    buckets = directory(counts, bucket_texts)
    n_owners = max(spark.sparkContext.defaultParallelism, n_chars // OWNER_CHARS)
    owner = owners(buckets, counts, n_owners)
    table = pa.table({"prefix": np.arange(1 << depth), "bucket": buckets, "owner": owner.astype("i4")})
    spark.createDataFrame(table).write.parquet(f"{folder}/directory")
    plain = F.regexp_replace(F.coalesce(F.col(f"doc.`{text}`"), F.lit("")), WHITE_SPACE, "")
    owned = (
        rows.select("hash", plain.alias("body"), "n_chars", "doc_id", "row")
        .mapInArrow(_local_texts(buckets, owner), _TEXTS)
        .repartitionById(n_owners, F.col("owner"))
        .sortWithinPartitions("bucket", "hash")
        .mapInArrow(_owned_buckets, _INDEX)
    )
    owned.write.partitionBy("owner").parquet(f"{folder}/buckets")
    return _entries(spark, folder)


def write_index(
    docs: DataFrame, folder: str, text: str = "text", doc_id: str = "doc_id", bucket_texts: int = BUCKET_TEXTS
) -> None:
    """Write the index of all documents to a new folder, for `find_known`.

    Missing texts count as empty, repeated rows as copies; no documents give an
    index without texts.
    """
    _build(_prepared(docs, text, doc_id), text, folder, bucket_texts)


def find_known(docs: DataFrame, folder: str, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """One row per document: doc_id, text_sha256, known_id and n_known.

    n_known is the number of indexed documents with an equal text, 0 for a new one, and
    known_id the one of them that `find_copies` keeps. Reads the buckets' ranges that the
    documents fall into, and compares digests, for the index holds no texts. The documents are
    not compared with each other. Missing texts count as empty; other columns are ignored.
    """
    spark = docs.sparkSession
    places = spark.read.parquet(f"{folder}/directory").select("prefix", "owner")
    depth = places.count().bit_length() - 1
    rows = staged(_hashed(docs, text, doc_id), "looked-up")
    places = F.broadcast(places)  # at most 2 ** MAX_DEPTH rows of two numbers
    ranges = rows.select(_prefix(depth)).distinct().join(places, "prefix").select("owner").distinct()
    read = ranges.toArrow()["owner"].to_pylist()
    entries = _entries(spark, folder).where(F.col("owner").isin(read))
    found = entries.select("hash", "text_sha256", F.col("keep_id").alias("known_id"), F.col("group_size").alias("n"))
    return rows.join(found, ["hash", "text_sha256"], "left").select(
        "doc_id", "text_sha256", "known_id", F.coalesce("n", F.lit(0)).alias("n_known")
    )


def _decided(docs: DataFrame, text: str, doc_id: str) -> DataFrame:
    rows = _prepared(docs, text, doc_id)
    index = _build(rows, text, staging_folder(docs.sparkSession, "text-index"), BUCKET_TEXTS)
    decided = rows.join(index.drop("owner", "bucket"), ["hash", "text_sha256"])
    return decided.withColumn("kept", F.col("row") == F.col("keep_row"))


def find_copies(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256.

    Of texts that are equal but for white space, the longest stays, then the one
    with the least doc_id; ids that are missing come last, and of rows that agree in
    all this one stays. A missing text counts as empty, and empty texts are copies
    of each other. Other columns are ignored; no documents give no rows.
    """
    return _decided(docs, text, doc_id).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def without_copies(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """The documents that stay, with all their columns."""
    return _decided(docs, text, doc_id).where("kept").select("doc.*")
