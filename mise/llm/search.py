"""Ranked lexical search: the best documents of a corpus for each item of a query set.

The corpus is read once. Every document becomes a short vector: how often it holds
each term that some item asks for. Blocks of these vectors are grown into a trie whose
paths name the terms a document holds, commonest term first, so that like documents
share a path. Each node knows the most occurrences of every term and the least length
below it, which bound the score of any document there. An item is searched depth first,
the most promising branch first, and a branch whose bound is below the item's worst
kept document is cut off. The result is exact.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mise.llm.shared import staged

ITEM_BYTES = 4 << 20  # item text sent to the tasks at once; more items take more passes
TERMS_TOGETHER = 4096  # different terms of the items that share a trie
DOCS_TOGETHER = 2048  # documents in a trie
LEAF_DOCS = 48  # a branch with no more documents is not split

# ASCII letters and digits and all bytes of other characters make up terms
_FOLD = bytes(b if b > 127 else ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(256))


def terms(text: str | bytes | None) -> list[bytes]:
    """The terms of a text: runs of ASCII letters and digits and of characters beyond
    ASCII, with A to Z in lower case."""
    data = text.encode() if isinstance(text, str) else text or b""
    return data.translate(_FOLD).split()


class Item(NamedTuple):
    """An item's terms, as columns of its group's trie, and their weights."""

    number: int
    columns: np.ndarray
    weights: np.ndarray


def gain(tf: np.ndarray, length: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Scores of rows of occurrences (rows, terms): grows with tf, falls with length."""
    parts = 1_000_000_000 * tf // (1000 * tf + 12 * length[:, None])
    return parts @ weights


@dataclass
class Trie:
    """Documents in path order, and the branches over them."""

    tf: np.ndarray  # (documents, terms)
    length: np.ndarray
    docs: np.ndarray
    spans: list[tuple[int, int]]  # a node's documents
    children: list[list[int]]
    most: np.ndarray  # (nodes, terms): most occurrences below a node
    least: np.ndarray  # least length below a node

    @classmethod
    def grow(cls, tf: np.ndarray, length: np.ndarray, docs: np.ndarray) -> Trie:
        """tf has the commonest term first. An edge spells eight terms of the path."""
        path = np.packbits(tf == 0, axis=1)
        order = np.ascontiguousarray(path).view(f"S{path.shape[1]}").ravel().argsort(kind="stable")
        tf, length, docs, path = tf[order], length[order], docs[order], path[order]
        differs = path[1:] != path[:-1]
        shared = np.where(differs.any(1), differs.argmax(1), path.shape[1])  # with the next document
        spans, children = [(0, len(docs))], []
        for start, end in spans:  # grows on the way; children come after their parent
            below: list[int] = []
            fork = shared[start : end - 1].min() if end - start > LEAF_DOCS else path.shape[1]
            if fork < path.shape[1]:
                first = start
                cuts = [*(start + 1 + np.flatnonzero(shared[start : end - 1] == fork)).tolist(), end]
                for cut, following in zip(cuts, [*cuts[1:], None]):
                    if following is None or following - first > LEAF_DOCS:  # small neighbours share a leaf
                        below.append(len(spans))
                        spans.append((first, cut))
                        first = cut
            children.append(below)
        most = np.empty((len(spans), tf.shape[1]), tf.dtype)
        least = np.empty(len(spans), np.int64)
        for node in range(len(spans) - 1, -1, -1):
            below, (start, end) = children[node], spans[node]
            most[node] = most[below].max(0) if below else tf[start:end].max(0)
            least[node] = least[below].min() if below else length[start:end].min()
        return cls(tf, length, docs, spans, children, most, least)

    def search(self, item: Item, best: Best) -> None:
        """Offer best every document that can still enter it."""
        open_nodes = [(math.inf, 0)]
        while open_nodes:
            bound, node = open_nodes.pop()
            if bound < best.floor:
                continue
            below = self.children[node]
            if below:
                bounds = gain(self.most[below][:, item.columns].astype(np.int64), self.least[below], item.weights)
                open_nodes += sorted(zip(bounds.tolist(), below))
            else:
                at = slice(*self.spans[node])
                scores = gain(self.tf[at][:, item.columns].astype(np.int64), self.length[at], item.weights)
                best.offer(scores, self.docs[at])


class Best:
    """The k best documents of an item so far; equal scores go to the smaller number."""

    def __init__(self, k: int) -> None:
        self.k, self.floor = k, 1  # a score of 0 does not count
        self.scores = self.docs = np.empty(0, np.int64)

    def offer(self, scores: np.ndarray, docs: np.ndarray) -> None:
        good = scores >= self.floor
        if not good.any():
            return
        scores, docs = np.concatenate([self.scores, scores[good]]), np.concatenate([self.docs, docs[good]])
        kept = np.lexsort([docs, -scores])[: self.k]
        self.scores, self.docs = scores[kept], docs[kept]
        if len(kept) == self.k:
            self.floor = int(self.scores[-1])


def _vectors(docs: DataFrame, text: str, doc: str, numbers: dict[bytes, int]) -> DataFrame:
    """Per document with a term: its number of terms, and of the numbered terms those
    that it holds with their occurrences."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(i, 512) for b in batches for i in range(0, b.num_rows, 512)):
            sizes, held = [], []
            for row, t in enumerate(batch.column(1).cast(pa.large_binary())):
                words = terms(t.as_py())
                sizes.append(len(words))
                asked = np.fromiter(filter(None, map(numbers.get, words)), np.int64)
                held.append(asked + (row << 32))
            keys, counts = np.unique(np.concatenate(held), return_counts=True)
            ends = np.searchsorted(keys >> 32, np.arange(len(sizes) + 1)).astype("i4")
            columns = [
                batch.column(0),
                pa.array(sizes, pa.int64()),
                pa.ListArray.from_arrays(ends, pa.array((keys & 0xFFFFFFFF).astype("i4"))),
                pa.ListArray.from_arrays(ends, pa.array(counts.astype("i4"))),
            ]
            yield pa.record_batch(columns, names=["doc", "size", "terms", "tf"])

    rows = docs.select(F.col(doc).cast("long").alias("doc"), F.col(text).alias("text"))
    return rows.mapInArrow(read, "doc long, size long, terms array<int>, tf array<int>").where("size > 0")


def _document_counts(vectors: DataFrame, n_terms: int) -> np.ndarray:
    """How many documents hold each numbered term."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(n_terms + 1, np.int64)
        for batch in batches:
            found += np.bincount(batch.column(0).flatten().to_numpy(), minlength=n_terms + 1)
        held = np.flatnonzero(found)
        yield pa.record_batch([pa.array(held), pa.array(found[held])], names=["term", "docs"])

    parts = vectors.select("terms").mapInArrow(count, "term long, docs long")
    counts = np.zeros(n_terms + 1, np.int64)
    for row in parts.groupBy("term").agg(F.sum("docs").alias("docs")).collect():  # a row per term of the items
        counts[row["term"]] = row["docs"]
    return counts


def _groups(items: list[Counter], held_by: np.ndarray, weights: np.ndarray) -> list[tuple[np.ndarray, list[Item]]]:
    """Items in groups of few enough terms: each group's terms, commonest first, and its
    items. Terms that no document holds are left out."""
    groups, group, together = [], [], set()
    for number, asked in enumerate(items):
        asked = Counter({t: n for t, n in asked.items() if held_by[t]})
        if group and len(together | asked.keys()) > TERMS_TOGETHER:
            groups.append((together, group))
            group, together = [], set()
        if asked:
            group.append((number, asked))
            together = together | asked.keys()
    out = []
    for together, group in [*groups, (together, group)] if group else groups:
        path = np.array(sorted(together, key=lambda t: (-held_by[t], t)))
        column = {t: i for i, t in enumerate(path.tolist())}
        out.append((path, [
            Item(number, np.array([column[t] for t in asked]), np.array([n * weights[t] for t, n in asked.items()]))
            for number, asked in group
        ]))
    return out


def _search_block(docs: DataFrame, items: list[Counter], numbers: dict[bytes, int], text: str, doc: str, k: int) -> DataFrame:
    """(item, doc, score): per task the k best documents of each item, which is numbered
    by its place."""
    vectors = staged(_vectors(docs, text, doc, numbers), "term-vectors")
    n_docs, n_terms = vectors.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(1))).first()
    held_by = _document_counts(vectors, len(numbers))
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(d) + 1))) for d in held_by])
    groups = _groups(items, held_by, weights)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = {item.number: Best(k) for _, group in groups for item in group}
        for batch in (b.slice(i, DOCS_TOGETHER) for b in batches for i in range(0, b.num_rows, DOCS_TOGETHER)):
            length = 75 + 25 * batch.column(1).to_numpy() * n_docs // n_terms
            row = np.repeat(np.arange(len(batch)), batch.column(2).value_lengths().to_numpy())
            term, tf = batch.column(2).flatten().to_numpy(), batch.column(3).flatten().to_numpy()
            for path, group in groups:
                column = np.full(len(numbers) + 1, -1)
                column[path] = np.arange(len(path))
                here = column[term]
                table = np.zeros((len(batch), len(path)), "i4")
                table[row[here >= 0], here[here >= 0]] = tf[here >= 0]
                trie = Trie.grow(table, length, batch.column(0).to_numpy())
                for item in group:
                    trie.search(item, best[item.number])
        for number, found in best.items():
            columns = [pa.array(np.full(len(found.docs), number)), pa.array(found.docs), pa.array(found.scores)]
            yield pa.record_batch(columns, names=["item", "doc", "score"])

    ranked = vectors.where("doc IS NOT NULL AND size(terms) > 0").select("doc", "size", "terms", "tf")
    return ranked.mapInArrow(search, "item long, doc long, score long")


def search(
    docs: DataFrame, items: DataFrame, k: int = 20, text: str = "text", doc: str = "doc_id", item: str = "item_id"
) -> DataFrame:
    """(item, rank, doc, score): each item's k best documents with a score above 0,
    ranked from 1, equal scores by ascending doc.

    docs has a whole-number key `doc`, items a key `item`; both have the column `text`.
    A rare term counts more, its repetition less and less, and a long document less. A
    missing text has no terms; an item without terms that occur gets no rows. Rows of
    items that repeat a key are read as one item, once per different text; documents are
    not merged, so copies rank one after the other. A document without a key counts in
    the statistics but is not ranked. Other columns are ignored.
    """
    spark = docs.sparkSession
    asked = items.where(f"`{item}` IS NOT NULL").select(F.col(item).alias("item"), F.col(text).alias("text")).distinct()
    size = asked.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    passes = size // ITEM_BYTES + 1
    found = None
    for turn in range(passes):
        mine = asked.where(F.pmod(F.xxhash64("item"), F.lit(passes)) == turn).collect()
        numbers: dict[bytes, int] = {}
        wanted: dict = {}
        for row in sorted(mine, key=str):
            counts = wanted.setdefault(row["item"], Counter())
            counts.update(numbers.setdefault(t, len(numbers) + 1) for t in terms(row["text"]))
        keys = spark.createDataFrame(
            list(enumerate(wanted)), f"item long, key {items.schema[item].dataType.simpleString()}"
        )
        best = _search_block(docs, list(wanted.values()), numbers, text, doc, k)
        order = Window.partitionBy("item").orderBy(F.desc("score"), "doc")
        ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        ranked = ranked.join(F.broadcast(keys), "item").select(
            F.col("key").alias(item), "rank", F.col("doc").alias(doc), "score"
        )
        found = ranked if found is None else found.unionByName(ranked)
    return found
