"""Token ids, packing, id files and length counts against the tokenizer itself."""

import os
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.classic.dataframe import DataFrame
from tokenizers import Tokenizer

from mise.llm import packing
from mise.llm.id_files import pack_block, read_ids, unpack_block, write_ids
from mise.llm.lengths import at_limits, length_histogram, token_counts
from mise.llm.mixing import mixed
from mise.llm.packing import cut, pack, places
from mise.llm.shared import shared_folder, stored, with_file_row
from mise.llm.tokens import WordEncoder

FILES = {n: os.path.join(os.environ["TOKENIZER_DIR"], n) for n in ("byte_bpe_50k.json", "word_bpe_49k.json")}
ENCODERS = {n: (WordEncoder(f, max_words=50), Tokenizer.from_file(f)) for n, f in FILES.items()}
TEXTS = [
    (3, "One line.\nTwo (lines), isn't it?  Yes\t-- 42!"), (1, None), (2, ""), (None, "no id"), (2, "twice"), (2, "twice"),
    (9, "ΑΣ é  x <|endoftext|> z"), (7, "word " * 9000), (8, " ".join(f"n{i}" for i in range(3000))),
]


def _docs(spark, texts=TEXTS):
    return spark.createDataFrame([(i, t, "x") for i, t in texts], "doc_id long, text string, place string")


def _ids(name, text, end):
    return [*ENCODERS[name][1].encode(text or "", add_special_tokens=False).ids, end]


@pytest.mark.parametrize("name", FILES)
@settings(max_examples=300, deadline=None)
@given(st.text(st.sampled_from(" \n\t \x1cabZé'.,!-1Σ́ß中<|"), max_size=40))
def test_words_encode_like_whole_texts(name, text):
    words, whole = ENCODERS[name]
    assert np.frombuffer(words.encode(text), "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("name", FILES)
@settings(max_examples=200, deadline=None)
@given(st.lists(st.none() | st.text(st.sampled_from(" \n\t\x1cabZé'.,!-1Σß中"), max_size=20), max_size=8), st.sampled_from([1, 40, 10**6]))
def test_columns_encode_like_their_texts(name, texts, part_bytes):
    words, whole = ENCODERS[name]
    column = pa.array(["cut off", *texts], pa.string()).slice(1)
    found = [np.frombuffer(ids, "<u4").tolist() for ids in words.encode_all(column, part_bytes)]
    assert found == [whole.encode(t or "", add_special_tokens=False).ids for t in texts]


def test_words_met_once_are_not_kept():
    words = WordEncoder(FILES["byte_bpe_50k.json"])
    list(words.encode_all(pa.array(["a twice rare", "b twice seldom"])))
    assert set(words) == {"twice"}


def test_workers_pass_ids_on_in_small_batches(spark, monkeypatch):
    monkeypatch.setattr(packing, "HELD_BYTES", 1000)
    found = {}
    docs = spark.createDataFrame([(i, i, "word " * 100) for i in range(50)], "_row long, doc_id long, text string")
    monkeypatch.setattr(DataFrame, "mapInArrow", lambda df, work, schema: found.update(work=work))
    packing.cut_documents(docs, FILES["word_bpe_49k.json"], 2, 4096, keep_ids=True)
    batch = pa.record_batch({"_row": range(50), "doc_id": range(50), "text": ["word " * 100] * 50})
    sizes = [b.num_rows for b in found["work"]([batch])]
    assert sum(sizes) == 50 and max(sizes) <= 3


def test_pack_places_every_id_once(spark):
    rows = pack(_docs(spark), FILES["word_bpe_49k.json"], 2, capacity=256, keep_ids=True).collect()
    sequences, found = defaultdict(list), Counter()
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
        assert crc32(r.ids) == r.ids_crc32 and len(r.ids) == 4 * r.length
        found[r.doc_id, r.start, bytes(r.ids)] += 1
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 256
    want = Counter()
    for doc_id, text in TEXTS:
        ids = np.array(_ids("word_bpe_49k.json", text, 2), "<u4")
        start = 0
        for length, _ in cut(len(ids), places(256)):
            want[doc_id, start, ids[start : start + length].tobytes()] += 1
            start += length
    assert found == want
    assert sorted(sequences) == list(range(len(sequences)))
    assert pack(_docs(spark, []), FILES["word_bpe_49k.json"], 2).count() == 0


def test_sequences_keep_the_mixture(spark):
    # Source "long" fills whole sequences, source "short" an eighth of one.
    rows = [(i, "word " * 639, "long") for i in range(60)] + [(i, "word " * 7, "short") for i in range(60, 5380)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    targets = spark.createDataFrame([("long", 0.5), ("short", 0.5)], "source string, weight double")
    # files of unequal sizes, which Spark reads largest first
    order = mixed(docs, targets, block_bytes=4000).coalesce(1).withColumn("at", F.monotonically_increasing_id())
    files = stored(order.repartitionByRange(5, F.sqrt("at")).sortWithinPartitions("at"), shared_folder(spark, "test-mixed"))
    numbered = with_file_row(files, "_turn")
    assert [r["at"] for r in numbered.orderBy("_turn").collect()] == list(range(len(rows)))
    pieces = pack(numbered, FILES["word_bpe_49k.json"], 2, capacity=64, order=F.col("_turn")).collect()
    tokens = Counter()
    tenth = (max(r.sequence_id for r in pieces) + 1) / 10
    for r in pieces:
        tokens[r.sequence_id // tenth, r.doc_id < 60] += r.length
    assert all(0.4 < tokens[run, True] / (tokens[run, True] + tokens[run, False]) < 0.6 for run in range(10))


@settings(max_examples=200, deadline=None)
@given(st.integers(1, 20_000), st.sampled_from([64, 100, 4096]))
def test_pieces_fill_their_places(length, capacity):
    pieces = list(cut(length, places(capacity)))
    assert sum(n for n, _ in pieces) == length
    assert all(place - place / 32 <= n <= place for n, place in pieces)


@settings(max_examples=200, deadline=None)
@given(st.lists(st.one_of(st.integers(0, 300), st.integers(0, 2**32 - 1)), min_size=1, max_size=300))
def test_blocks_round_trip(ids):
    ids = np.array(ids, "<u4")
    assert (unpack_block(b"xyz" + pack_block(ids), 3) == ids).all()


def test_files_hold_all_ids_in_order(spark):
    folder = shared_folder(spark, "test-ids")
    write_ids(_docs(spark), folder, FILES["byte_bpe_50k.json"], 0)
    rows = sorted(read_ids(spark, folder, keep_ids=True).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == sorted((i for i, _ in TEXTS), key=lambda i: -1 if i is None else i)
    end = 0
    for r in rows:
        assert r.start == end and r.n_tokens == len(r.ids) // 4 and r.ids_crc32 == crc32(r.ids)
        end += r.n_tokens
    want = Counter((i, np.array(_ids("byte_bpe_50k.json", t, 0), "<u4").tobytes()) for i, t in TEXTS)
    assert Counter((r.doc_id, bytes(r.ids)) for r in rows) == want


def test_histogram_answers_limits(spark):
    lengths = [len(_ids("byte_bpe_50k.json", t, 0)) - 1 for _, t in TEXTS]
    counts = token_counts(_docs(spark), FILES["byte_bpe_50k.json"])
    histogram = length_histogram(counts)
    for r in histogram.collect():
        assert r.n_docs == lengths.count(r.n_tokens)
        assert r.docs_longer == sum(n > r.n_tokens for n in lengths)
        assert r.kept_tokens == sum(min(n, r.n_tokens) for n in lengths)
        assert r.lost_tokens == sum(lengths) - r.kept_tokens
    for r in at_limits(histogram, [0, 5, 100, 10**6]).collect():
        assert r.kept_tokens == sum(min(n, r.context_limit) for n in lengths)
    assert length_histogram(counts.limit(0)).count() == 0
