"""Pairing payments without detail lines with detail lines without a payment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mise.functions import parse_date, parse_date_strict, parse_money_strict
from mise.functions.names import digits, name_words
from mise.operators import attach_branch_label, first_in_source_order
from mise.operators.matching import match_best_first
from mise.schemas import DETAIL_COLUMNS, MONEY
from mise.sources.tables import Tables

MOST_DAYS_APART = 7


def _person(name: str, document: str) -> list:
    """What tells a payer: the document's digits, the name's words, and keys of which two
    rows of one person share at least one.

    Two names of which two thirds of all words are shared agree on one of the first
    n - ceil(2n/3) + 1 of n words, in any fixed order. Longer words, which fewer people
    have, come first.
    """
    words = name_words(name)
    rare_first = F.transform(F.array_sort(F.transform(words, lambda w: F.struct(-F.length(w), w.alias("word")))), lambda s: s["word"])
    n = F.size(words)
    first = F.slice(rare_first, 1, F.when(n > 0, n - F.ceil(n * 2 / 3).cast("int") + 1).otherwise(0))
    document = digits(document)
    keys = F.array_compact(F.array_append(first, F.concat(F.lit("#"), document)))
    return [document.alias("document"), words.alias("words"), keys.alias("keys")]


def unmatched_sides(t: Tables) -> tuple[DataFrame, DataFrame]:
    """Payments that lack detail lines, and payment ids that only detail lines name, each
    with date, amount and what tells the payer."""
    keys, has_id = ["branch_code", "CodigoCobranca"], F.col("CodigoCobranca").isNotNull()
    ledger, detail = t.payment_ledger.where(has_id), t.payment_detail.where(has_id)
    payments = first_in_source_order(ledger, keys, ["Nome", "Documento", "DataPagamento", "Valor"])
    payments = payments.join(detail.select(*keys).distinct(), keys, "left_anti").select(
        "branch_code", F.col("CodigoCobranca").alias("payment_id"),
        parse_date_strict("DataPagamento", "ledger DataPagamento").alias("day"),
        parse_money_strict("Valor", "ledger Valor").alias("amount"),
        *_person("Nome", "Documento"),
    )
    lines = detail.join(ledger.select(*keys).distinct(), keys, "left_anti")
    once = lines.groupBy("branch_code", *DETAIL_COLUMNS).agg(F.min(F.struct("src_file", "src_pos")).alias("source"))
    orphans = once.groupBy(*keys).agg(
        F.min_by(F.struct("Nome", "Documento", "Data"), "source").alias("first"),
        F.coalesce(F.sum(parse_money_strict("Valor", "detail Valor")), F.lit(0)).cast(MONEY).alias("amount"),
    )
    orphans = orphans.select("branch_code", F.col("CodigoCobranca").alias("orphan_id"), "amount", "first.*").select(
        "branch_code", "orphan_id", "amount", parse_date("Data").alias("day"), *_person("Nome", "Documento")
    )
    return payments, orphans


def possible_pairs(payments: DataFrame, orphans: DataFrame) -> DataFrame:
    """Pairs of one branch at most a week apart whose documents or names agree.

    Only rows that share a word or document and lie in the same or neighbouring stretches
    of the calendar are compared.
    """
    stretch = F.floor(F.unix_date("day") / (MOST_DAYS_APART + 1))
    p = payments.where("day IS NOT NULL").select("*", F.explode("keys").alias("key"), stretch.alias("stretch"))
    o = orphans.where("day IS NOT NULL").select("*", F.explode("keys").alias("key"))
    o = o.select("*", F.explode(F.array(stretch - 1, stretch, stretch + 1)).alias("stretch"))
    apart = F.abs(F.date_diff("p.day", "o.day"))
    shared = F.size(F.array_intersect("p.words", "o.words"))
    same_document = F.coalesce(F.col("p.document") == F.col("o.document"), F.lit(False))
    same_name = (shared > 0) & (3 * shared >= 2 * F.size(F.array_union("p.words", "o.words")))
    near = [F.col(f"p.{c}") == F.col(f"o.{c}") for c in ("branch_code", "key", "stretch")]
    found = p.alias("p").join(o.alias("o"), [*near, apart <= MOST_DAYS_APART, same_document | same_name])
    return found.select(
        "p.branch_code", "payment_id", "orphan_id",
        (F.col("p.amount") - F.col("o.amount")).cast(MONEY).alias("difference"),
        apart.alias("days_apart"), same_document.alias("same_document"),
    ).distinct()


def probable_payment_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The likeliest pairs of a payment without lines and lines without a payment.

    Pairs are taken by smallest difference of amounts (unknown last), then fewest days
    apart, then ids, each side once.
    """
    t = Tables(spark, tables_dir)
    difference = F.col("difference")
    closeness = F.struct(
        difference.isNull(), F.coalesce(F.abs(difference), F.lit(0).cast(MONEY)), "days_apart", "payment_id", "orphan_id"
    )
    pairs = possible_pairs(*unmatched_sides(t)).withColumn("closeness", closeness)
    taken = match_best_first(pairs, ["branch_code", "payment_id"], ["branch_code", "orphan_id"], "closeness")
    return attach_branch_label(taken, t.branches).select(
        "Unidade", "payment_id", "orphan_id", "difference", "days_apart", "same_document"
    )
