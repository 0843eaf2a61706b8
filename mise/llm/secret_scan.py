"""Credentials in texts: a wide pattern, and a random forest that removes its
false positives.

Any long run of letters and digits that is not a plain word is a candidate, and so is
any value, however short, that is given to a password, secret, token or key or stands
between a user's name and a host. Most are harmless: identifiers, checksums, card numbers. The forest learns from labelled
findings how a credential differs: in its length, in how often it changes between
letters and digits, in how much of it reads like the corpus's own words, and in the
words around it and the path (here the source) of the text.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mise.llm.shared import staged

LEAST_LENGTH = 16
# letters and digits with the signs of common encodings; a digit, or a capital after
# a small letter, tells a candidate from a plain word
CANDIDATE = rf"^(?=.*(?:[0-9]|[a-z][A-Z]))[A-Za-z0-9+/_.$#%-]{{{LEAST_LENGTH},}}$"

# Two marks are put before values whose place gives them away.
GIVEN, LOGIN = "\x01", "\x02"
GIVEN_AFTER = r"""(?i)(?:password|passwd|pwd|secret|token|key)["'\u201d\u2019\])]*\s*[:=]+\s*["'\u201c\u2018(\[]*(?=\S)"""
LOGIN_AFTER = rf""":(?=[^\s:@/"'{GIVEN}]+@)"""
WORD = (
    rf"""{GIVEN}[^\s"'\u201c\u201d\u2018\u2019&,;<>()\[\]{GIVEN}{LOGIN}]+|{LOGIN}[^\s@]+"""
    r"|[\p{L}\p{M}\p{N}+/_.$#%-]+"
)
SENTENCE_END = ".?"  # not part of a candidate at its end

DICTIONARY_COUNT = 5  # a word belongs to the dictionary from this many uses on
MAX_FINDINGS = 50_000  # labelled findings that the forest is fitted on
NEIGHBOUR_FEATURES = 256
SECRET_FROM = 0.5

_NUMBERS = [
    "length", "digits", "capitals", "signs", "to_digit", "to_letter", "to_capital", "hex_only", "coverage",
]


def candidates(docs: DataFrame, text: str = "text", path: str = "source") -> DataFrame:
    """docs without text and path, with a row per candidate: place (its word number),
    candidate, path, and near (its neighbours, marked by position)."""
    others = [c for c in docs.columns if c not in (text, path)]
    marked = F.regexp_replace(F.coalesce(F.col(text), F.lit("")), GIVEN_AFTER, f"$0{GIVEN}")
    marked = F.regexp_replace(marked, LOGIN_AFTER, f":{LOGIN}")
    words = F.regexp_extract_all(marked, F.lit(WORD), F.lit(0))
    marks = F.lit(GIVEN + LOGIN)

    def told(word: Column) -> Column:
        return word.startswith(GIVEN) | word.startswith(LOGIN)

    numbered = F.transform(
        "words",
        lambda w, i: F.struct(
            i.alias("place"), F.rtrim(F.ltrim(w, marks), F.lit(SENTENCE_END)).alias("word"), told(w).alias("told")
        ),
    )
    long = F.filter(
        numbered,
        lambda x: (x["told"] & (x["word"] != "")) | (F.length(x["word"]) >= LEAST_LENGTH) & x["word"].rlike(CANDIDATE),
    )

    def around(place: Column) -> Column:
        def word(step: int) -> Column:
            found = F.when(place + step >= 0, F.get("words", place + F.lit(step)))
            return F.concat(F.lit(f"{step} "), F.lower(F.ltrim(F.coalesce(found, F.lit("")), marks)))

        return F.array(word(-2), word(-1), word(1))

    found = docs.select(*others, F.coalesce(F.col(path), F.lit("")).alias("path"), words.alias("words")).select(
        *others, "path", F.explode(F.transform(long, lambda x: F.struct(
            x["place"].cast("long").alias("place"), x["word"].alias("candidate"), around(x["place"]).alias("near"),
        ))).alias("found"),
    )
    return found.select(*others, "path", "found.*")


def word_parts(docs: DataFrame, text: str = "text") -> DataFrame:
    """The three-letter parts (column part) of the corpus's dictionary.

    Parts consist of the letters a to z, so there are at most 26 ** 3.
    """
    words = F.explode(F.split(F.lower(F.col(text)), "[^a-z]+"))
    counted = docs.select(words.alias("word")).where("length(word) >= 3").groupBy("word").count()
    known = counted.where(F.col("count") >= DICTIONARY_COUNT)
    part = F.transform(F.sequence(F.lit(1), F.length("word") - 2), lambda i: F.substr("word", i, F.lit(3)))
    return known.select(F.explode(part).alias("part")).distinct()


def features(found: DataFrame, parts: DataFrame) -> DataFrame:
    """found with the numbers and neighbours that the forest looks at."""
    length = F.length("candidate")

    def share(pattern: str) -> Column:
        return F.regexp_count("candidate", F.lit(pattern)) / length

    counts = {
        "length": length.cast("double"),
        "digits": share("[0-9]"),
        "capitals": share("[A-Z]"),
        "signs": share("[^A-Za-z0-9]"),
        "to_digit": share("[A-Za-z](?=[0-9])"),
        "to_letter": share("[0-9](?=[A-Za-z])"),
        "to_capital": share("[a-z](?=[A-Z])"),
        "hex_only": F.col("candidate").rlike("^(?:[0-9a-f]+|[0-9A-F]+)$").cast("double"),
    }
    # Each different candidate is compared with the dictionary once.
    at = F.sequence(F.lit(1), F.greatest(length - 2, F.lit(1)))  # short ones have one part
    own = F.transform(at, lambda i: F.substr(F.lower("candidate"), i, F.lit(3)))
    each = found.select("candidate").distinct().select("candidate", F.explode(F.array_distinct(own)).alias("part"))
    covered = (
        each.join(parts.select("part", F.lit(1.0).alias("known")), "part", "left")
        .groupBy("candidate")
        .agg((F.coalesce(F.sum("known"), F.lit(0.0)) / F.count("*")).alias("coverage"))
    )
    neighbours = F.concat("near", F.array(F.concat(F.lit("path "), "path")))
    return found.withColumns(counts | {"neighbours": neighbours}).join(covered, "candidate")


def fit(findings: DataFrame, parts: DataFrame, trees: int = 40, depth: int = 8) -> PipelineModel:
    """A forest fitted on labelled findings: rows of `candidates` with is_secret.

    At most MAX_FINDINGS of them are used, chosen by hash, so that a model costs the
    same however many findings people have labelled.
    """
    chosen = findings.orderBy(F.xxhash64("candidate", "near", "place")).limit(MAX_FINDINGS)
    labelled = features(chosen, parts).withColumn("label", F.col("is_secret").cast("double"))
    stages = [
        HashingTF(inputCol="neighbours", outputCol="hashed", numFeatures=NEIGHBOUR_FEATURES, binary=True),
        VectorAssembler(inputCols=[*_NUMBERS, "hashed"], outputCol="features"),
        RandomForestClassifier(numTrees=trees, maxDepth=depth, featureSubsetStrategy="0.2", seed=11),
    ]
    return Pipeline(stages=stages).fit(labelled)


def score(found: DataFrame, parts: DataFrame, model: PipelineModel) -> DataFrame:
    """found with probability and is_secret."""
    columns = [c for c in found.columns if c not in ("probability", "is_secret")]
    scored = model.transform(features(found.select(*columns), parts))
    probability = vector_to_array("probability")[1]
    return scored.select(*columns, probability.alias("probability")).withColumn(
        "is_secret", F.col("probability") >= SECRET_FROM
    )


def scan(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Every candidate in docs (doc_id, text, source), judged: doc_id, place, length,
    starts_with, candidate_sha256, probability and is_secret.

    findings are labelled texts (text, source, finding, is_secret): a finding is the
    candidate that the label is for. The result names a candidate by its hash and
    first letters, so that it can be stored without spreading credentials. Texts
    that are missing, or hold no candidate, give no rows; repeated rows and missing
    ids are kept as they are; other columns are ignored. Without findings of both
    kinds there is nothing to learn from, and fitting fails.
    """
    docs = docs.select("doc_id", "text", "source")
    parts = staged(word_parts(docs), "dictionary")
    labelled = candidates(findings.select("text", "source", "finding", "is_secret"))
    labelled = labelled.where("candidate = finding").drop("finding")
    found = staged(candidates(docs), "candidates")
    return score(found, parts, fit(staged(labelled, "findings"), parts)).select(
        "doc_id",
        "place",
        F.length("candidate").alias("length"),
        F.substr("candidate", F.lit(1), F.lit(4)).alias("starts_with"),
        F.sha2("candidate", 256).alias("candidate_sha256"),
        "probability",
        "is_secret",
    )
