"""Ranked search against scoring every document. Texts are made up."""

import math
import random
import re
from collections import Counter

import pytest

from mise.llm import search

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def ranked(docs, items, k):
    """Every document scored for every item."""
    counts = [(i, Counter(terms(t))) for i, t in docs]
    counts = [(i, c, sum(c.values())) for i, c in counts if c]
    n, total = len(counts), sum(size for *_, size in counts)
    held = Counter(t for _, c, _ in counts for t in c)
    rows = []
    for item, text in items:
        scores = []
        for i, c, size in counts:
            m = 75 + 25 * size * n // total
            score = sum(
                math.floor(1000 * math.log((2 * n + 2) / (2 * held[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m))
                for t in terms(text)
            )
            if score > 0 and i is not None:
                scores.append((-score, i))
        rows += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(rows)


@pytest.mark.parametrize("together", [(4096, 2048, 48), (12, 64, 3)])
def test_equals_scoring_everything(spark, monkeypatch, together):
    for name, value in zip(("TERMS_TOGETHER", "DOCS_TOGETHER", "LEAF_DOCS"), together):
        monkeypatch.setattr(search, name, value)
    chance = random.Random(5)
    words = [f"{a}{b}" for a in ("the", "Of", "é", "x9", "ÉÀ", "zu") for b in range(40)]
    weights = [1 / (i + 1) for i in range(len(words))]

    def text(n):
        return chance.choice([" ", ", ", "_", "\n"]).join(chance.choices(words, weights, k=n))

    docs = [(i, text(chance.choice([1, 5, 40, 200]))) for i in range(500)]
    docs += [(500 + i, docs[3][1]) for i in range(60)]  # copies tie
    docs += [(600, None), (601, ""), (602, "..."), (None, docs[4][1]), (603, text(20_000))]
    items = [(i, text(12)) for i in range(30)] + [(98, None), (99, "nowhere")]
    found = search.search(
        spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id long, text string, score string").repartition(3),
        spark.createDataFrame(items, "item_id int, text string"),
        k=7,
    )
    assert sorted(map(tuple, found.collect())) == ranked(docs, items, 7)


def test_items_in_several_passes(spark, monkeypatch):
    monkeypatch.setattr(search, "ITEM_BYTES", 10)
    docs = [(1, "red fox"), (2, "red hen red"), (3, "blue whale"), (4, "grey cat")]
    items = [("a", "red"), ("b", "blue whale"), ("c", "fox cat")]
    found = search.search(
        spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id string, text string")
    )
    assert sorted(map(tuple, found.collect())) == ranked(docs, items, 20)


def test_nothing_to_search(spark):
    docs = spark.createDataFrame([(1, "red fox")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "red")], "item_id long, text string")
    assert search.search(docs.limit(0), items).count() == 0
    assert search.search(docs, items.limit(0)).count() == 0
