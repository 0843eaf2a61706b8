"""Language identification: gradients, held-out accuracy and odd texts."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from mise.llm import languages, queries
from tests.conftest import data_dir


def small_network():
    net = languages.Network.fresh(["a", "b", "c"], np.random.default_rng(1), units=5)
    for name in ("read", "recur", "label"):
        setattr(net, name, getattr(net, name).astype("f8"))
    return net


def test_gradients_equal_differences():
    net, rng = small_network(), np.random.default_rng(2)
    stretches, truth = rng.integers(0, 256, (4, 9)).astype(np.uint8), np.array([0, 1, 2, 1])
    real = np.arange(9) < np.array([9, 5, 1, 9])[:, None]
    _, slopes = languages.gradients(net, stretches, real, truth)
    for weight, slope in zip(net.weights(), slopes):
        for place in np.argsort(-np.abs(slope), axis=None)[:5]:
            at = np.unravel_index(place, slope.shape)
            losses = []
            for change in (1e-5, -2e-5):
                weight[at] += change
                losses.append(languages.gradients(net, stretches, real, truth)[0])
            weight[at] += 1e-5
            assert slope[at] == pytest.approx((losses[0] - losses[1]) / 2e-5, rel=1e-4, abs=1e-8)


def test_texts_are_read_whole_and_alone():
    net = languages.Network.fresh(["a", "b"], np.random.default_rng(3))
    texts = [b"x" * n for n in (0, 1, 64, 65, 70_000)] + ["é".encode() * 40]
    data, lengths = np.frombuffer(b"".join(texts), np.uint8), np.array([len(t) for t in texts])
    together = languages.text_chances(net, data, np.cumsum(lengths) - lengths, lengths)
    for text, chances in zip(texts[1:], together[1:]):
        alone = languages.text_chances(net, np.frombuffer(text, np.uint8), np.zeros(1, int), np.array([len(text)]))
        assert chances == pytest.approx(alone[0], abs=1e-5) and chances.sum() == pytest.approx(1, abs=1e-5)
    assert not together[0].any()


def test_held_out_accuracy(spark):
    found = queries.document_languages(spark, data_dir("sf0.01"))
    truth = queries.documents(spark, data_dir("sf0.01")).select("doc_id", "lang")
    right, all_held_out = found.where("held_out").join(truth, "doc_id").agg(
        F.count_if(F.col("lang_pred") == F.col("lang")), F.count("*")
    ).first()
    assert right / all_held_out >= 0.97


def test_odd_texts(spark):
    labelled = [("uno dos tres cuatro " * 9, "es"), ("one two three four " * 9, "en"), (None, "en"), ("x", None)]
    net = languages.fit(spark.createDataFrame(labelled, "text string, lang string"))
    assert net.languages == ["en", "es"]
    texts = ["tres cuatro dos uno", "four three one", None, "", "12 + 3 = 15!", "ß"]
    docs = spark.createDataFrame([(t, "taken") for t in texts], "text string, score string")
    got = {r["text"]: (r["lang_pred"], r["score"]) for r in languages.identify(docs, net).collect()}
    assert got[texts[0]][0] == "es" and got[texts[1]][0] == "en" and 0.5 <= got[texts[0]][1] <= 1
    assert {got[t] for t in texts[2:5]} == {("und", 0.0)} and got["ß"][0] in ("en", "es")
    unlabelled = languages.fit(spark.createDataFrame([], "text string, lang string"))
    assert {r["lang_pred"] for r in languages.identify(docs, unlabelled).collect()} == {"und"}
