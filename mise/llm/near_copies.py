"""Near duplicates: an n-gram Jaccard join with Bayesian candidate pruning.

Two texts are linked when their sets of five-word shingles have a Jaccard
similarity of at least THRESHOLD.

1. Every text gets its shingles and MinHash values. Texts with equal shingles are
   one set from here on.
2. Sets that agree in a whole band of MinHash values meet in a bucket. Buckets with
   the same members are the same work, so one of them stays.
3. A bucket's pairs compare further MinHash values a few at a time. A pair is
   dropped once the posterior probability that it reaches the threshold is below
   TOLERANCE; what is left is verified on the shingles themselves.
4. Linked sets form classes, through any chain of links.

A large bucket is cut into blocks, and every pair of blocks is a task's work of
bounded size. A bucket reports links per set, never the pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mise.llm.shared import staged, with_row
from mise.operators.components import connected_components

WORDS = 5  # words in a shingle
THRESHOLD = 0.8
TOLERANCE = 1e-5
BAND_VALUES, BANDS = 4, 18  # a pair at the threshold shares a band with probability 0.9999
STEP, STEPS = 16, 4  # further values are compared in STEPS steps of STEP
BLOCK_SETS = 512
SLICE_WORDS = 1 << 18  # texts are worked on together up to this many words
SHINGLE_BYTES = 5  # 40 bits: in a pair of texts, no two of some hundred shingles collide

_NO_BUCKET = np.iinfo("i8").max
_SETS = pa.schema(
    [
        ("row", pa.int64()),
        ("doc_id", pa.int64()),
        ("set_id", pa.int64()),
        ("n_shingles", pa.int32()),
        ("bands", pa.list_(pa.int64())),
        ("values", pa.binary()),
    ]
)
_SETS_SQL = "row long, doc_id long, set_id long, n_shingles int, bands array<long>, values binary"


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers over their whole range."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def least_matches(threshold: float, tolerance: float) -> list[int]:
    """After each step, the matching values that a pair needs to stay.

    With a uniform prior, m matches among n values leave the threshold t a
    posterior probability of P(X <= m), X being binomial with n + 1 trials of t.
    """
    needs = []
    for n in range(STEP, STEP * STEPS + 1, STEP):
        below, m = 0.0, -1
        while below < tolerance:
            m += 1
            below += comb(n + 1, m) * threshold**m * (1 - threshold) ** (n + 1 - m)
        needs.append(m)
    return needs


def _shingles(words: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(document, shingle) of every distinct shingle, in order, from the word hashes
    of the documents. A text of fewer than WORDS words is one shingle."""
    padded = np.concatenate([words, np.zeros(WORDS, "u8")])
    rolled = np.zeros(len(words), "u8")
    for k in range(WORDS):
        ends = np.repeat(counts, counts) - (np.arange(len(words)) - np.repeat(starts, counts))
        rolled = _mixed(rolled + np.where(ends > k, padded[k : k + len(words)], 0))
    # the windows that start in time to be whole, and the first one of each text
    place = np.arange(len(words)) - np.repeat(starts, counts)
    whole = (place == 0) | (place + WORDS <= np.repeat(counts, counts))
    docs = np.repeat(np.arange(len(counts)), counts)[whole]
    found = rolled[whole] >> np.uint64(64 - 8 * SHINGLE_BYTES)
    order = np.lexsort((found, docs))
    docs, found = docs[order], found[order]
    new = np.ones(len(docs), bool)
    new[1:] = (docs[1:] != docs[:-1]) | (found[1:] != found[:-1])
    return docs[new], found[new]


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches in slices of whole texts that a worker's memory holds easily."""
    for batch in batches:
        words = np.cumsum(pa.compute.list_value_length(batch.column(2)).to_numpy(zero_copy_only=False))
        start = 0
        while start < len(batch):
            before = words[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(words, before + SLICE_WORDS, "right")))
            yield batch.slice(start, end - start)
            start = end


def _make_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per text (row, doc_id, word hashes) its set; null for a text without words."""
    n_values = BANDS * BAND_VALUES + STEP * STEPS
    factors = np.random.default_rng(7).integers(0, 1 << 32, n_values, "u4") | np.uint32(1)
    for batch in _slices(batches):
        counts = pa.compute.list_value_length(batch.column(2)).to_numpy(zero_copy_only=False)
        if not counts.all():
            none = batch.filter(pa.array(counts == 0))
            nulls = [pa.nulls(len(none), f.type) for f in list(_SETS)[2:]]
            yield pa.record_batch([*none.columns[:2], *nulls], schema=_SETS)
            batch = batch.filter(pa.array(counts > 0))
            counts = counts[counts > 0]
        if not len(batch):
            continue
        counts = counts.astype("i8")
        words = batch.column(2).flatten().to_numpy().view("u8")
        docs, found = _shingles(words, np.cumsum(counts) - counts, counts)
        starts = np.searchsorted(docs, np.arange(len(counts)))
        sizes = np.diff(np.append(starts, len(docs)))
        short = (_mixed(found) >> np.uint64(32)).astype("u4")
        values = np.stack([np.minimum.reduceat(short * f, starts) for f in factors], axis=1)
        set_ids = _mixed(np.add.reduceat(_mixed(found + np.uint64(1)), starts)).view("i8")
        bands = np.zeros((len(counts), BANDS), "u8")
        for k in range(BAND_VALUES):
            bands = _mixed(bands + values[:, k * BANDS : (k + 1) * BANDS])
        bands = _mixed(bands + np.arange(BANDS, dtype="u8")).view("i8")
        further = np.ascontiguousarray(values[:, BANDS * BAND_VALUES :])
        columns = [
            *batch.columns[:2],
            pa.array(set_ids),
            pa.array(sizes.astype("i4")),
            pa.array(list(bands), pa.list_(pa.int64())),
            pa.array([v.tobytes() for v in further], pa.binary()),
        ]
        yield pa.record_batch(columns, schema=_SETS)


def _add_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the third column, word hashes of texts with words, by the shingles."""
    for batch in _slices(batches):
        counts = pa.compute.list_value_length(batch.column(2)).to_numpy(zero_copy_only=False).astype("i8")
        words = batch.column(2).flatten().to_numpy().view("u8")
        docs, found = _shingles(words, np.cumsum(counts) - counts, counts)
        edges = np.searchsorted(docs, np.arange(len(counts) + 1))
        raw = found.astype("<u8").view("u1").reshape(-1, 8)[:, :SHINGLE_BYTES]
        sets = pa.array([raw[a:b].tobytes() for a, b in zip(edges, edges[1:])], pa.binary())
        columns = [*batch.columns[:2], sets, *batch.columns[3:]]
        yield pa.record_batch(columns, names=batch.schema.names)


def _groups(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[list[dict]]:
    """The rows of each group, from batches sorted by their first `keys` columns."""
    key, rows = None, []
    for batch in batches:
        for row in batch.to_pylist():
            new = tuple(row.values())[:keys]
            if new != key:
                if rows:
                    yield rows
                key, rows = new, []
            rows.append(row)
    if rows:
        yield rows


def _candidates(rows: list[dict], needs: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """The pairs of a group that are left after the MinHash values."""
    bucket, one, two = rows[0]["bucket"], rows[0]["block_a"], rows[0]["block_b"]
    block = np.array([r["block"] for r in rows])
    if one == two:
        a, b = np.triu_indices(len(rows), 1)
    else:
        a, b = (x.ravel() for x in np.meshgrid(np.flatnonzero(block == one), np.flatnonzero(block == two)))
    size = np.array([r["n_shingles"] for r in rows])
    fits = np.minimum(size[a], size[b]) >= THRESHOLD * np.maximum(size[a], size[b])
    a, b = a[fits], b[fits]
    values = np.stack([np.frombuffer(r["values"], "<u4") for r in rows])
    matches = np.zeros(len(a), "i4")
    for step, need in enumerate(needs):
        part = values[:, step * STEP : (step + 1) * STEP]
        matches += (part[a] == part[b]).sum(1, dtype="i4")
        stay = matches >= need
        a, b, matches = a[stay], b[stay], matches[stay]
    # a pair that meets in several buckets belongs to the least of them
    buckets = np.full((len(rows), BANDS), _NO_BUCKET)
    for i, row in enumerate(rows):
        for met in row["buckets"]:
            buckets[i, met["band"]] = met["bucket"]
    least = np.where(buckets[a] == buckets[b], buckets[a], _NO_BUCKET).min(1, initial=_NO_BUCKET)
    own = least == bucket
    return a[own], b[own]


def _verified(rows: list[dict], a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The pairs whose shingles reach the threshold."""
    order = np.argsort(a, kind="stable")
    a, b = a[order], b[order]
    sets = {}
    for i in np.unique(np.concatenate([a, b])):
        raw = np.frombuffer(rows[i]["shingles"], "u1").reshape(-1, SHINGLE_BYTES)
        wide = np.zeros((len(raw), 8), "u1")
        wide[:, :SHINGLE_BYTES] = raw
        sets[i] = wide.view("<u8").ravel()
    linked = np.zeros(len(a), bool)
    firsts, starts = np.unique(a, return_index=True)
    for i, low, high in zip(firsts, starts, np.append(starts[1:], len(a))):
        own, others = sets[i], [sets[j] for j in b[low:high]]
        sizes = np.array([len(s) for s in others])
        shingles = np.concatenate(others)
        at = np.minimum(np.searchsorted(own, shingles), len(own) - 1)
        shared = np.add.reduceat(own[at] == shingles, np.cumsum(sizes) - sizes, dtype="i8")
        linked[low:high] = shared >= THRESHOLD * (len(own) + sizes - shared) - 1e-9
    return a[linked], b[linked]


def _links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per group and linked set: its links, and one set that it hangs together with."""
    needs = least_matches(THRESHOLD, TOLERANCE)
    for rows in _groups(batches, 3):
        a, b = _verified(rows, *pairs) if len((pairs := _candidates(rows, needs))[0]) else pairs
        if not len(a):
            continue
        copies = np.array([r["copies"] for r in rows])
        links = np.bincount(a, copies[b], len(rows)) + np.bincount(b, copies[a], len(rows))
        root = np.arange(len(rows))
        while True:  # the least set that can be reached over the group's links
            low = np.minimum(root[a], root[b])
            before = root.copy()
            np.minimum.at(root, a, low)
            np.minimum.at(root, b, low)
            root = root[root]
            if (root == before).all():
                break
        ids = np.array([r["set_id"] for r in rows])
        hit = np.flatnonzero(links)
        columns = [pa.array(ids[hit]), pa.array(ids[root[hit]]), pa.array(links[hit].astype("i8"))]
        yield pa.record_batch(columns, names=["set_id", "other_id", "links"])


def _word_hashes(text: str) -> Column:
    words = F.filter(F.split(F.lower(text), r"\s+"), lambda w: w != "")
    return F.coalesce(F.transform(words, lambda w: F.xxhash64(w)), F.array().cast("array<bigint>"))


def _linked_sets(docs: DataFrame, sets: DataFrame, groups: DataFrame) -> DataFrame:
    """(set_id, other_id, links) from every bucket. groups has a text per set (set_id,
    row, copies); shingles are made again only for texts that meet others."""
    one_each = sets.select("set_id", "row", "bands").join(groups, ["set_id", "row"])
    bands = one_each.select("set_id", "row", "copies", F.posexplode("bands").alias("band", "bucket"))
    buckets = bands.groupBy("bucket").agg(
        F.count("*").alias("members"), F.bit_xor(F.xxhash64("set_id")).alias("who")
    )
    buckets = buckets.where("members > 1").groupBy("members", "who").agg(F.min("bucket").alias("bucket"))
    n_blocks = F.ceil(F.col("members") / F.lit(BLOCK_SETS)).cast("int")
    met = bands.join(buckets.select("bucket", n_blocks.alias("n_blocks")), "bucket")
    per_set = met.groupBy("row", "set_id", "copies").agg(
        F.collect_list(F.struct("band", "bucket", "n_blocks")).alias("met")  # at most one per band
    )
    meets = sets.select("row", "n_shingles", "values").join(per_set, "row")
    described = docs.select("row", "text").join(meets, "row").select(
        "set_id", "copies", _word_hashes("text").alias("shingles"), "n_shingles", "values", "met"
    )
    kinds = described.schema.simpleString()[len("struct<") : -1].replace("shingles:array<bigint>", "shingles:binary", 1)
    wide = described.mapInArrow(_add_shingles, kinds).select(
        "set_id", "copies", "n_shingles", "values", "shingles",
        F.expr("transform(met, m -> struct(m.band, m.bucket))").alias("buckets"),
        F.explode("met").alias("m"),
    )
    block = F.pmod(F.xxhash64("set_id", F.lit(1)), F.col("m.n_blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("m.n_blocks") - 1))
    meeting = wide.withColumn("block", block).withColumn("other", other).select(
        F.col("m.bucket").alias("bucket"),
        F.least("block", "other").alias("block_a"),
        F.greatest("block", "other").alias("block_b"),
        "block", "set_id", "copies", "n_shingles", "buckets", "values", "shingles",
    )
    keys = ["bucket", "block_a", "block_b"]
    return (
        meeting.repartition(*keys).sortWithinPartitions(*keys)
        .mapInArrow(_links, "set_id long, other_id long, links long")
    )


def _classes(docs: DataFrame) -> DataFrame:
    """(row, doc_id, class_id, n_links, keep_row) per document of the staged table
    docs (row, doc_id, text)."""
    hashed = docs.select("row", "doc_id", _word_hashes("text"))
    texts = staged(hashed.mapInArrow(_make_sets, _SETS_SQL), "min-hashes")
    groups = texts.where("set_id IS NOT NULL").groupBy("set_id").agg(
        F.count("*").alias("copies"), F.min("row").alias("row")
    )
    links = staged(_linked_sets(docs, texts, groups), "links")
    parts = connected_components(links.select(F.col("set_id").alias("a"), F.col("other_id").alias("b")))
    totals = links.groupBy("set_id").agg(F.sum("links").alias("links"))
    sets = (
        groups.select("set_id", "copies")
        .join(parts.withColumnRenamed("node", "set_id"), "set_id", "left")
        .join(totals, "set_id", "left")
        .select(
            "set_id",
            F.coalesce("component", "set_id").alias("component"),
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        )
    )
    members = texts.select("row", "doc_id", "set_id").join(sets, "set_id", "left").drop("set_id")
    first = members.where("component IS NOT NULL").groupBy("component").agg(
        F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row")).alias("first")
    )
    alone = F.col("first").isNull()
    return members.join(first, "component", "left").select(
        "row",
        "doc_id",
        F.when(alone, F.col("doc_id")).otherwise(F.col("first.doc_id")).alias("class_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.when(alone, F.col("row")).otherwise(F.col("first.row")).alias("keep_row"),
    )


def find_near_copies(docs: DataFrame) -> DataFrame:
    """One row per document (doc_id, text): doc_id, class_id and n_links.

    class_id is the least doc_id of the documents that hang together, n_links the
    number of other documents that the document itself is linked to. Words are
    compared in lower case. A text without words has no links and a class of its
    own. Repeated rows are copies of each other. Documents without an id take part;
    a class is named after one only if it has no other. Other columns are ignored;
    no documents give no rows.
    """
    numbered = with_row(docs.select(F.col("doc_id").cast("long"), "text"), "row")
    return _classes(staged(numbered, "near-copies")).select("doc_id", "class_id", "n_links")


def without_near_copies(docs: DataFrame) -> DataFrame:
    """One document of each class, that with the least doc_id, with all columns."""
    rows = staged(with_row(docs.select(F.struct("*").alias("doc")), "row"), "near-copies")
    found = _classes(rows.select("row", F.col("doc.doc_id").cast("long").alias("doc_id"), F.col("doc.text").alias("text")))
    # stored by itself, its size lets Spark decide whether the documents must move
    dropped = staged(found.where("row <> keep_row").select("row"), "dropped")
    return rows.join(dropped, "row", "left_anti").select("doc.*")
