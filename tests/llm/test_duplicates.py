"""Exact and near duplicates against brute force over small made-up texts."""

import re
from hashlib import sha256

from mise.llm.exact_copies import directory, find_copies, find_known, owners, without_copies, write_index
from mise.llm.near_copies import find_near_copies, least_matches, without_near_copies

SCHEMA = "doc_id long, text string, row string, hash string, doc string"


def _docs(spark, texts):
    """Documents with further columns, whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "r", "h", "d") for i, t in texts], SCHEMA)


def _words(start, n):
    return [f"w{i}" for i in range(start, start + n)]


def test_exact_copies_match_brute_force(spark):
    texts = [(5, "a b"), (3, "ab"), (4, "a  b"), (9, None), (8, ""), (7, " \t\n"), (1, "A b"), (None, "ab "), (2, "x" * 200_000)]
    texts += [(2, "x" * 200_000)] + [(100 + i, "the same") for i in range(300)]
    got = find_copies(_docs(spark, texts)).collect()
    groups = {}
    for doc_id, text in texts:
        groups.setdefault(re.sub("[\x20\x09-\x0d]", "", text or ""), []).append((-len(text or ""), doc_id is None, doc_id or 0))
    assert len(got) == len(texts)
    want = {sha256(t.encode()).hexdigest(): (min(g)[2], len(g)) for t, g in groups.items()}
    assert all((r.keep_id, r.group_size) == want[r.text_sha256] for r in got)
    assert sum(r.kept for r in got) == len(groups)
    kept = without_copies(_docs(spark, texts))
    assert kept.columns == ["doc_id", "text", "row", "hash", "doc"]
    assert kept.count() == len(groups)


def test_directory_splits_only_overfull_buckets():
    import numpy as np

    assert directory(np.array([1, 1, 1, 1]), 4).tolist() == [0, 0, 0, 0]
    assert directory(np.array([9, 1, 1, 1]), 4).tolist() == [0, 1, 2, 2]


def test_tasks_own_ranges_of_whole_buckets():
    import numpy as np

    counts = np.array([3, 0, 5, 9, 1, 1, 0, 5])
    buckets = directory(counts, 6)
    owner = owners(buckets, counts, 4)
    assert owner.tolist() == sorted(owner) and 0 <= owner.min() and owner.max() < 4
    assert all(len(set(owner[buckets == b])) == 1 for b in set(buckets))
    assert owners(np.zeros(4, "i8"), np.zeros(4, "i8"), 3).tolist() == [0] * 4


def test_later_documents_are_looked_up_in_the_index(spark, tmp_path):
    first = [(i, f"text {i % 400}") for i in range(1000)] + [(None, "no id"), (7000, None), (7001, " ")]
    write_index(_docs(spark, first), f"{tmp_path}/index", bucket_texts=16)
    assert spark.read.parquet(f"{tmp_path}/index/directory").select("bucket").distinct().count() > 20
    later = [(1, "text  5"), (2, "text 5"), (3, "text 400"), (4, "noid"), (5, ""), (None, "te xt399")]
    got = {r.doc_id: (r.known_id, r.n_known) for r in find_known(_docs(spark, later), f"{tmp_path}/index").collect()}
    assert got == {1: (5, 3), 2: (5, 3), 3: (None, 0), 4: (None, 1), 5: (7001, 2), None: (399, 2)}
    assert find_known(_docs(spark, []), f"{tmp_path}/index").count() == 0
    write_index(_docs(spark, []), f"{tmp_path}/none")
    assert {r.n_known for r in find_known(_docs(spark, later), f"{tmp_path}/none").collect()} == {0}


def test_no_documents(spark):
    none = _docs(spark, [])
    assert find_copies(none).count() == without_copies(none).count() == 0
    assert find_near_copies(none).count() == without_near_copies(none).count() == 0


def test_near_copies_match_brute_force(spark):
    texts = []
    for family in range(12):
        base = _words(1000 * family, 90)
        for k in range(8):  # ever more words replaced: a chain from equal to unlike
            changed = base[:]
            changed[45 : 45 + 2 * k] = _words(10**6 + 1000 * family + 100 * k, 2 * k)
            texts.append((len(texts), " ".join(changed)))
    texts += [(500, texts[0][1].upper()), (501, texts[0][1]), (501, texts[0][1])]
    texts += [(600, None), (601, ""), (602, " \n"), (603, "two words"), (604, "Two  words"), (605, "three words here")]
    texts += [(700, " ".join(_words(5 * 10**6, 30_000)))]

    def shingles(text):
        words = (text or "").lower().split()
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets = [shingles(t) for _, t in texts]
    links, root = [0] * len(texts), list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and len(a & sets[j]) >= 0.8 * len(a | sets[j]):
                links[i] += 1
                links[j] += 1
                old, new = root[i], root[j]
                root = [new if r == old else r for r in root]
    classes = {}
    for (doc_id, _), r in zip(texts, root):
        classes[r] = min(classes.get(r, doc_id), doc_id)
    got = sorted(tuple(r) for r in find_near_copies(_docs(spark, texts)).collect())
    assert got == sorted((i, classes[r], n) for (i, _), r, n in zip(texts, root, links))
    kept = without_near_copies(_docs(spark, texts))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(classes.values())


def test_large_buckets_are_cut_into_blocks(spark, monkeypatch):
    # one family of texts that differ in one word each: all are linked to all
    base = _words(0, 120)
    texts = [(i, " ".join([*base[:-1], f"end{i}"])) for i in range(60)]
    monkeypatch.setattr("mise.llm.near_copies.BLOCK_SETS", 16)
    got = find_near_copies(_docs(spark, texts)).collect()
    assert {(r.class_id, r.n_links) for r in got} == {(0, 59)}


def test_more_matches_are_needed_with_every_step():
    needs = least_matches(0.8, 1e-4)
    assert needs == sorted(needs) and needs[-1] < 0.8 * 64
