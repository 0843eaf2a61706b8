"""Language identification with a recurrent network over bytes.

Two gated recurrent units read a text's UTF-8 bytes, one from each side, and
together label every byte with the probability of each language; a document's
probabilities are the mean over all its bytes. The network is small, trained in
numpy by backpropagation through time on a bounded sample of labelled documents,
and then applied to every whole text by Spark's tasks.

Texts are read in stretches of STRETCH bytes, each from a blank state, so that
many stretches advance together and memory stays bounded however long a text is.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STRETCH = 64  # bytes read from one blank state
UNITS = 12  # units of each reading direction
TOGETHER = 512  # stretches that advance together
BATCH = 128  # stretches in one step of training
UNDETERMINED = "und"

SAMPLE_DOCS = 2000  # most labelled documents per language that training sees
SAMPLE_CHARS = 600  # characters taken from each of them


@dataclass
class Network:
    """Weights of both directions (first axis: forwards, backwards)."""

    languages: list[str]
    read: np.ndarray  # (2, 256, 3 units): what a byte adds to update, reset and candidate
    recur: np.ndarray  # (2, units, 3 units)
    label: np.ndarray  # (2, units, languages)

    @classmethod
    def fresh(cls, languages: list[str], rng: np.random.Generator, units: int = UNITS) -> Network:
        def draw(*shape: int) -> np.ndarray:
            return rng.normal(0, units**-0.5, shape).astype("f4")

        return cls(languages, draw(2, 256, 3 * units), draw(2, units, 3 * units), draw(2, units, len(languages)))

    def weights(self) -> list[np.ndarray]:
        return [self.read, self.recur, self.label]


def _both_ways(stretches: np.ndarray) -> np.ndarray:
    """(count, length) bytes as (length, 2, count): in order, and reversed."""
    return np.stack([stretches.T, stretches.T[::-1]], 1).astype(np.intp)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def gradients(net: Network, stretches: np.ndarray, real: np.ndarray, truth: np.ndarray) -> tuple[float, list]:
    """Mean loss over the real bytes of some stretches, and its gradients.

    stretches (count, length) are bytes, real marks those that are not padding,
    truth is each stretch's language.
    """
    bytes_read, units = _both_ways(stretches), net.recur.shape[1]
    steps, _, count = bytes_read.shape
    side = np.arange(2)[:, None]
    state = np.zeros((2, count, units), net.read.dtype)
    states, kept = [state], []
    for now in bytes_read:
        seen, past = net.read[side, now], state @ net.recur
        gates = _sigmoid(seen[..., : 2 * units] + past[..., : 2 * units])
        update, reset = gates[..., :units], gates[..., units:]
        recalled = past[..., 2 * units :]
        candidate = np.tanh(seen[..., 2 * units :] + reset * recalled)
        state = candidate + update * (state - candidate)
        states.append(state)
        kept.append((update, reset, recalled, candidate))

    forwards = np.stack([s[0] for s in states[1:]])
    backwards = np.stack([s[1] for s in states[:0:-1]])
    scores = forwards @ net.label[0] + backwards @ net.label[1]
    scores = np.exp(scores - scores.max(-1, keepdims=True))
    chance = scores / scores.sum(-1, keepdims=True)
    weight = real.T[..., None] / real.sum()
    right = np.eye(len(net.languages), dtype=chance.dtype)[truth]
    loss = float(-(weight[..., 0] * np.log((chance * right).sum(-1) + 1e-12)).sum())
    wrong = ((chance - right) * weight).astype(chance.dtype)

    d_label = np.stack([np.einsum("tbu,tbl->ul", h, wrong) for h in (forwards, backwards)])
    from_labels = np.stack([wrong @ net.label[0].T, (wrong @ net.label[1].T)[::-1]], 1)
    d_read, d_recur, d_state = np.zeros_like(net.read), np.zeros_like(net.recur), np.zeros_like(state)
    d_seen = np.empty((steps, 2, count, 3 * units), state.dtype)
    for t in range(steps - 1, -1, -1):
        update, reset, recalled, candidate = kept[t]
        before = states[t]
        d_state = d_state + from_labels[t]
        d_candidate = d_state * (1 - update) * (1 - candidate**2)
        d_update = d_state * (before - candidate) * update * (1 - update)
        d_reset = d_candidate * recalled * reset * (1 - reset)
        d_seen[t] = np.concatenate([d_update, d_reset, d_candidate], -1)
        d_past = np.concatenate([d_update, d_reset, d_candidate * reset], -1)
        d_recur += before.transpose(0, 2, 1) @ d_past
        d_state = d_state * update + d_past @ net.recur.transpose(0, 2, 1)
    for way in range(2):
        read = stretches.T[:: 1 - 2 * way].ravel()
        order = np.argsort(read, kind="stable")
        found, first = np.unique(read[order], return_index=True)
        d_read[way, found] = np.add.reduceat(d_seen[:, way].reshape(-1, 3 * units)[order], first)
    return loss, [d_read, d_recur, d_label]


def _stretches(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Texts, given by place in one run of bytes, as zero-padded stretches: the bytes,
    which of them are real, and the text that each stretch is from."""
    counts = -(-lengths // STRETCH)
    owner = np.repeat(np.arange(len(lengths)), counts)
    nth = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    left = lengths[owner] - nth * STRETCH
    places = (starts[owner] + nth * STRETCH)[:, None] + np.arange(STRETCH)
    real = np.arange(STRETCH) < left[:, None]
    return np.where(real, data[np.minimum(places, len(data) - 1)], 0), real, owner


def train(texts: list[str], languages: list[str], steps: int = 200, seed: int = 7) -> Network:
    """A network fitted to labelled texts by Adam. Every language has the same say,
    however many texts it has. No texts give a network without languages."""
    rng = np.random.default_rng(seed)
    names = sorted(set(languages))
    net = Network.fresh(names, rng)
    raw = [t.encode("utf-8", "replace") for t in texts]
    lengths = np.array([len(r) for r in raw], np.int64)
    if not lengths.sum():
        return Network.fresh([], rng)
    data = np.frombuffer(b"".join(raw), np.uint8)
    stretches, real, owner = _stretches(data, np.cumsum(lengths) - lengths, lengths)
    truth = np.searchsorted(names, languages)[owner]
    by_language = [np.flatnonzero(truth == k) for k in range(len(names))]
    by_language = [rows for rows in by_language if len(rows)]
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in net.weights()]
    for step in range(1, steps + 1):
        share = -(-BATCH // len(by_language))
        chosen = np.concatenate([rng.choice(rows, share) for rows in by_language])
        _, slopes = gradients(net, stretches[chosen], real[chosen], truth[chosen])
        size = min(1.0, 2.0 / (1e-9 + np.sqrt(sum(float((s**2).sum()) for s in slopes))))
        rate = 0.02 * (1 - step / (steps + 1))
        for weight, slope, (mean, square) in zip(net.weights(), slopes, moments):
            mean += 0.1 * (size * slope - mean)
            square += 0.01 * ((size * slope) ** 2 - square)
            weight -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return net


def label_bytes(net: Network, stretches: np.ndarray) -> np.ndarray:
    """Probabilities (length, count, languages) of every byte of some stretches.

    The same network as in `gradients`, arranged to reuse its arrays.
    """
    bytes_read, units = _both_ways(stretches), net.recur.shape[1]
    bytes_read[:, 1] += 256
    # an array each for update, reset and candidate; halved weights turn a sigmoid into a tanh
    halves = np.array([0.5, 0.5, 1], "f4")
    read = (net.read.reshape(512, 3, units) * halves[:, None]).transpose(1, 0, 2).copy()
    recur = (net.recur.reshape(2, units, 3, units) * halves[:, None]).transpose(2, 0, 1, 3).copy()
    state = np.zeros((2, len(stretches), units), "f4")
    past, seen = np.empty((2, 3, *state.shape), "f4")
    states = np.empty((len(bytes_read), *state.shape), "f4")
    gates, (update, reset, candidate) = past[:2], past
    for t, now in enumerate(bytes_read):
        np.matmul(state, recur, out=past)
        for table, out in zip(read, seen):
            np.take(table, now, axis=0, out=out, mode="clip")
        gates += seen[:2]
        np.tanh(gates, out=gates)
        gates += 1
        gates *= 0.5
        candidate *= reset
        candidate += seen[2]
        np.tanh(candidate, out=candidate)
        state -= candidate
        state *= update
        state += candidate
        states[t] = state
    scores = states[:, 0] @ net.label[0]
    scores += states[::-1, 1] @ net.label[1]
    np.exp(scores, out=scores)  # states lie between -1 and 1, so nothing overflows
    scores /= scores @ np.ones((len(net.languages),) * 2, "f4")
    return scores


def text_chances(net: Network, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Mean probabilities (texts, languages) over all bytes of texts in one run of bytes."""
    total = np.zeros((len(lengths), len(net.languages)))
    counts = -(-lengths // STRETCH)
    ends = np.cumsum(counts)
    for first in range(0, int(ends[-1]) if len(ends) else 0, TOGETHER):
        # the texts, or parts of texts, whose stretches are numbered first and up
        upto = min(first + TOGETHER, int(ends[-1]))
        a, b = np.searchsorted(ends, [first, upto - 1], "right")
        rows = np.arange(a, b + 1)
        skipped = np.maximum(first - (ends[rows] - counts[rows]), 0) * STRETCH
        left = np.minimum(lengths[rows], (upto - (ends[rows] - counts[rows])) * STRETCH) - skipped
        stretches, real, owner = _stretches(data, starts[rows] + skipped, left)
        sums = np.einsum("tbl,bt->bl", label_bytes(net, stretches), real.astype("f4"))
        np.add.at(total, a + owner, sums)
    return total / np.maximum(lengths, 1)[:, None]


def sample(labelled: DataFrame, text: str, lang: str, per_language: int = SAMPLE_DOCS) -> tuple[list[str], list[str]]:
    """Starts of about per_language different texts of each language, the same ones
    each time."""
    known = labelled.select(F.col(lang).alias("lang"), F.col(text).alias("text")).where("lang IS NOT NULL")
    sizes = known.groupBy("lang").count().collect()  # one row per language
    if not sizes:
        return [], []
    share = F.create_map(*[F.lit(x) for r in sizes for x in (r["lang"], per_language / r["count"])])
    draw = F.pmod(F.xxhash64("text"), F.lit(1 << 20)) / (1 << 20)
    drawn = known.where((F.col("text") != "") & (draw < share[F.col("lang")]))
    starts = drawn.select("lang", F.substring("text", 1, SAMPLE_CHARS).alias("text")).distinct()
    rows = starts.limit(2 * per_language * len(sizes)).collect()
    return [r["text"] for r in rows], [r["lang"] for r in rows]


def fit(labelled: DataFrame, text: str = "text", lang: str = "lang") -> Network:
    """A network that learned from labelled documents; rows without text or label are
    ignored. At most twice SAMPLE_DOCS documents per language reach the driver, with
    SAMPLE_CHARS characters each."""
    return train(*sample(labelled, text, lang))


def identify(docs: DataFrame, net: Network, text: str = "text") -> DataFrame:
    """docs with lang_pred, one of the network's languages, and score, its probability.

    Every row is judged by its text alone, whole. A text that is missing or has no
    letter is 'und' with score 0, as is every text when the network knows no language.
    Ties go to the first language by name. Columns named lang_pred and score are
    replaced.
    """

    @F.arrow_udf("lang string, score double")
    def judge(texts: pa.Array) -> pa.Array:
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"\0", np.uint8)
        chances = text_chances(net, data, ends[:-1], np.diff(ends))
        best = np.array(net.languages, object)[chances.argmax(1)]
        scores = np.minimum(chances.max(1), 1.0)
        return pa.StructArray.from_arrays([pa.array(best, pa.string()), pa.array(scores)], ["lang", "score"])

    lang, score = F.lit(UNDETERMINED), F.lit(0.0)
    if net.languages:
        has_letter = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))
        docs = docs.withColumn("_letters", has_letter)
        # Python work is done once, not again for each column taken from it
        docs = docs.withColumn("_judged", judge.asNondeterministic()(F.when(F.col("_letters"), F.col(text))))
        lang = F.when(F.col("_letters"), F.col("_judged.lang")).otherwise(lang)
        score = F.when(F.col("_letters"), F.col("_judged.score")).otherwise(score)
    return docs.withColumns({"lang_pred": lang, "score": score}).drop("_letters", "_judged")
