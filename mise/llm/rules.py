"""Quality rules over whole texts, kept as a ledger of failures.

Every rule is evaluated once per document. The ledger holds the measurements and
one bit per failed rule, so a policy (a chosen set of rules) is applied, changed
or compared later without reading a text again.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_WORD = re.compile("[^\x20\x09-\x0d]+")
_SYMBOLS = "#*$%&|<>"

MEASURES = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,"
    " n_lines long, n_upper_words long, n_exclaimed long"
)

# A rule's place in this list is its bit in the ledger: append, never reorder.
RULES: dict[str, str] = {
    "few_words": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "shouting": "100 * n_upper_words > 30 * n_words",
    "exclamations": "100 * n_exclaimed > 30 * n_words",
    "repeated_lines": "2 * n_dup_lines > n_lines",
    "long_words": "word_chars > 20 * n_words",
}

POLICIES: dict[str, tuple[str, ...]] = {
    "base": ("few_words", "repeated_phrases"),
    "2024-1": tuple(RULES),
}


def repeated_words(words: list[str]) -> int:
    """Words inside three-word windows that occur at least twice in the text."""
    windows = list(zip(words, words[1:], words[2:]))
    counts = Counter(windows)
    if len(counts) == len(windows):
        return 0
    covered, upto = 0, 0  # words before upto are counted
    for i, window in enumerate(windows):
        if counts[window] > 1:
            covered += i + 3 - max(i, upto)
            upto = i + 3
    return covered


def _measure(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = _WORD.findall(text)
    lines = [line for line in text.split("\n") if _WORD.search(line)]
    return (
        len(words),
        sum(map(len, words)),
        sum(map(text.count, _SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
        len(lines),
        sum(map(str.isupper, words)),
        sum(w[-1] == "!" for w in words),
    )


def measurements(text: Column) -> Column:
    """The MEASURES of a text, as a struct; a missing text has none of anything."""

    @F.pandas_udf(MEASURES)
    def measure(texts: pd.Series) -> pd.DataFrame:
        names = [m.split()[0] for m in MEASURES.split(",")]
        return pd.DataFrame([_measure(t) for t in texts], columns=names, dtype="int64")

    # Python work is done once, not again in every filter that Spark moves down
    return measure.asNondeterministic()(text)


def bits(rules: Iterable[str]) -> int:
    """The ledger mask of some rules."""
    places = list(RULES)
    return sum(1 << places.index(rule) for rule in rules)


def with_ledger(docs: DataFrame, text: str = "text", name: str = "ledger") -> DataFrame:
    """docs with a struct `name`: its measurements and `failures`, a bit per rule.

    An empty or missing text fails few_words alone. Every row is judged by itself,
    so repeated rows and missing ids change nothing; a column called `name` is
    replaced.
    """
    measured = docs.withColumn(name, measurements(F.col(text)))
    failures = F.lit(0).cast("long")
    for place, rule in enumerate(RULES.values()):
        failed = F.expr(re.sub(r"\b([a-z]\w*)\b", rf"`{name}`.\1", rule))
        failures = failures.bitwiseOR(F.when(failed, F.lit(1 << place)).otherwise(F.lit(0)))
    return measured.withColumn(name, F.col(name).withField("failures", failures))


def passes(failures: Column, policy: str) -> Column:
    """True when none of the policy's rules failed."""
    return failures.bitwiseAND(F.lit(bits(POLICIES[policy]))) == 0


def ablation(ledger: DataFrame, policy: str, failures: str = "failures") -> DataFrame:
    """Per rule of a policy: the documents it rejects, and those it alone rejects,
    which would come back without it."""
    rules = POLICIES[policy]
    masks = ledger.groupBy(
        F.col(failures).bitwiseAND(F.lit(bits(rules))).alias("mask")
    ).count()
    each = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(bits([r])).alias("bit")) for r in rules]))
    hit = F.col("mask").bitwiseAND(F.col("r.bit")) != 0
    return (
        masks.select("mask", "count", each.alias("r"))
        .groupBy(F.col("r.rule").alias("rule"))
        .agg(
            F.coalesce(F.sum(F.when(hit, F.col("count"))), F.lit(0)).alias("rejected"),
            F.coalesce(F.sum(F.when(F.col("mask") == F.col("r.bit"), F.col("count"))), F.lit(0)).alias("rejected_alone"),
        )
    )
