"""All stages on a small table: the packed ids are those of the documents that stay."""

import os
import random
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline


def prose(seed, length):
    chance = random.Random(seed)
    return " ".join("".join(chance.choices("abcdefghijklmnop", k=chance.randint(2, 8))) for _ in range(length))


def test_packed_ids_are_those_of_the_documents_that_stay(spark, out_dir):
    texts = {i: prose(i, 60 + 40 * i) for i in range(40)} | {40: prose(40, 30_000)}
    rows = [(i, t, "en", f"s{i % 3}") for i, t in texts.items()]
    rows += [(100, texts[5] + " \n", "en", None), (101, texts[20] + " nearly", None, "s1"), (102, texts[7], "en", "s0")]
    rows += [(200, None, None, None), (201, "", "en", "s0"), (202, "too short", "en", "s0"), (203, "again and again " * 50, "en", "s2")]
    docs = spark.createDataFrame([(*r, len(r[1] or ""), "x") for r in rows], "doc_id long, text string, lang string, source string, n_chars long, place string")
    docs.write.parquet(f"{out_dir}/documents.parquet")

    pieces = defaultdict(list)
    room = defaultdict(list)
    for p in corpus_pipeline.run(spark, out_dir).collect():
        pieces[p.doc_id].append((p.start, np.frombuffer(p.ids, "<u4").tolist()))
        room[p.sequence_id].append((p.offset, p.length))
    for parts in room.values():
        ends = [0, *np.cumsum([n for _, n in sorted(parts)]).tolist()]
        assert [offset for offset, _ in sorted(parts)] == ends[:-1] and ends[-1] <= 4096

    groups = [{5, 100}, {20, 101}, {7, 102}, *({i} for i in texts if i not in (5, 20, 7))]
    assert all(len(group & pieces.keys()) == 1 for group in groups) and len(pieces) == len(groups)
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    text_of = {i: t for i, t, *_ in rows}
    for doc, parts in pieces.items():
        ids = [x for _, part in sorted(parts) for x in part]
        assert ids == [*tokenizer.encode(text_of[doc], add_special_tokens=False).ids, 2]
    nothing = f"{out_dir}/nothing"
    docs.limit(0).write.parquet(f"{nothing}/documents.parquet")
    assert corpus_pipeline.run(spark, nothing).count() == 0
