"""Money reports: revenue, payment methods, lateness, debt and receipts.

Amount text is read with the strict decimal parser: a malformed amount in
the rows a report uses stops the job instead of being skipped silently.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mise.functions import parse_date, parse_date_strict, parse_money_strict
from mise.operators import attach_branch_label, count_where, first_in_source_order, sum_or_zero
from mise.operators.ranking import positions_in_sorted_groups
from mise.plans import summaries
from mise.plans.datasets import INTEREST_CONCEPT
from mise.plans.reports import Reports
from mise.schemas import DETAIL_COLUMNS, MONEY
from mise.sources.tables import Tables

CONFIRMED = summaries.CONFIRMED
# Payment window the upstream ledger listing uses by default.
DEFAULT_PAYMENTS_FROM = dt.date(2000, 4, 1)
DEFAULT_PAYMENTS_TO = dt.date(2030, 4, 1)


def _confirmed_paid(payments_ds: DataFrame) -> DataFrame:
    return payments_ds.where((F.col("Estado") == CONFIRMED) & F.col("DataPagamento").isNotNull())


def newest_first_order() -> list:
    """Sort order of the ledger listing: ids that are whole numbers by value,
    descending; then other ids by text, descending, null last; ties (equal
    values such as '7' and '007') in source order."""
    ident = F.col("CodigoCobranca")
    is_number = F.coalesce(ident.rlike(r"^[0-9]+\z"), F.lit(False))
    # Digit strings compare by value as (length without leading zeros, digits),
    # which holds for ids of any length.
    digits = F.when(is_number, F.regexp_replace(ident, "^0+", ""))
    return [
        is_number.desc(),
        F.length(digits).desc(),
        digits.desc(),
        F.when(~is_number, ident).desc_nulls_last(),
        F.col("src_file").asc(),
        F.col("src_pos").asc(),
    ]


def ledger_newest_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ledger of each branch in listing order: newest payment id first.

    Numeric ids rank by value, descending; other or null ids follow by text,
    descending, null last; ties keep source order.
    """
    t = Tables(spark, tables_dir)
    ledger = attach_branch_label(t.payment_ledger, t.branches).select(
        "Unidade", "CodigoCobranca", "Estado", "Valor", "src_file", "src_pos"
    )
    ranked = positions_in_sorted_groups(ledger, "Unidade", newest_first_order())
    return ranked.select(
        "Unidade", "position", "CodigoCobranca", "Estado", "Valor", "src_file", "src_pos"
    )


def payments_in_date_range(
    spark: SparkSession,
    tables_dir: str,
    lo: dt.date = DEFAULT_PAYMENTS_FROM,
    hi: dt.date = DEFAULT_PAYMENTS_TO,
) -> DataFrame:
    """Payments (cobranca rows) registered between lo and hi, both included."""
    pay = Reports(spark, tables_dir).payments
    return pay.where(F.col("DataRegistro").between(F.lit(lo), F.lit(hi)))


def unmatched_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger payments with no detail line (null id matching null id within
    a branch), so no student can be credited with them."""
    pay = Reports(spark, tables_dir).payments
    return pay.where(F.col("_merge") == "left_only").select(
        "Unidade", "CodigoCobranca", "DataRegistro", "DataVencimento", "Estado", "Valor"
    )


def orphan_payment_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per branch, detail lines naming a payment id that the branch's ledger lacks."""
    t = Tables(spark, tables_dir)
    ids = t.payment_ledger.where(F.col("CodigoCobranca").isNotNull()).select(
        "branch_code", "CodigoCobranca"
    ).distinct()
    orphans = t.payment_detail.where(F.col("CodigoCobranca").isNotNull()).join(
        ids, ["branch_code", "CodigoCobranca"], "left_anti"
    )
    return attach_branch_label(orphans, t.branches).groupBy("Unidade").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("CodigoCobranca").alias("payment_ids"),
        F.count_distinct("CodigoAluno").alias("students"),
    )


def monthly_revenue_by_branch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Confirmed revenue per branch and month of the payment (detail) date."""
    pay = _confirmed_paid(Reports(spark, tables_dir).payments)
    return pay.groupBy(
        "Unidade", F.year("DataPagamento").alias("year"), F.month("DataPagamento").alias("month")
    ).agg(
        sum_or_zero("Valor", MONEY).alias("revenue"),
        F.count(F.lit(1)).alias("payments"),
        F.count_distinct("CodigoAluno").alias("students"),
    )


def payment_method_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each branch's confirmed revenue splits across payment methods."""
    t = Tables(spark, tables_dir)
    ledger = attach_branch_label(t.payment_ledger, t.branches).where(F.col("Estado") == CONFIRMED)
    per_method = ledger.select(
        "Unidade", "FormaPagamento", parse_money_strict("Valor", "ledger Valor").alias("_v")
    ).groupBy("Unidade", "FormaPagamento").agg(
        F.count(F.lit(1)).alias("payments"), sum_or_zero("_v", MONEY).alias("amount")
    )
    total = F.sum("amount").over(Window.partitionBy("Unidade"))
    share = F.when(total != 0, F.col("amount").cast("double") / total.cast("double"))
    return per_method.select("Unidade", "FormaPagamento", "payments", "amount", share.alias("share"))


def late_payments_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per branch and due month: confirmed payments and those registered late."""
    pay = Reports(spark, tables_dir).payments.where(
        (F.col("Estado") == CONFIRMED)
        & F.col("DataRegistro").isNotNull()
        & F.col("DataVencimento").isNotNull()
    )
    late = F.col("DataRegistro") > F.col("DataVencimento")
    return pay.groupBy(
        "Unidade", F.year("DataVencimento").alias("year"), F.month("DataVencimento").alias("month")
    ).agg(
        F.count(F.lit(1)).alias("payments"),
        count_where(late).alias("late"),
        sum_or_zero(F.when(late, F.col("Valor")), MONEY).alias("late_amount"),
        F.avg(F.when(late, F.datediff("DataRegistro", "DataVencimento"))).alias("mean_days_late"),
    )


def overdue_by_course(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overdue amounts per branch and course (interest lines excluded)."""
    debts = Reports(spark, tables_dir).debts.select(
        "Unidade", "Curso", "CodigoAluno", "DataVencimento",
        parse_money_strict("ValorDivida", "debt ValorDivida").alias("_v"),
    )
    return debts.groupBy("Unidade", "Curso").agg(
        F.count(F.lit(1)).alias("charges"),
        sum_or_zero("_v", MONEY).alias("amount"),
        F.count_distinct("CodigoAluno").alias("students"),
        F.min("DataVencimento").alias("oldest_due"),
    )


def interest_charges_by_branch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The interest lines left out of the debt and receivable datasets, per branch."""
    t = Tables(spark, tables_dir)
    debts = t.debt_report.where(F.col("Conceito") == INTEREST_CONCEPT).select(
        "branch_code", "CodigoAluno", F.lit("debts").alias("source"),
        parse_money_strict("ValorDivida", "debt ValorDivida").alias("_v"),
    )
    receivables = t.receivable_report.where(F.col("Conceito") == INTEREST_CONCEPT).select(
        "branch_code", "CodigoAluno", F.lit("receivables").alias("source"),
        parse_money_strict("Saldo", "receivable Saldo").alias("_v"),
    )
    lines = attach_branch_label(debts.unionByName(receivables), t.branches)
    return lines.groupBy("Unidade", "source").agg(
        F.count(F.lit(1)).alias("lines"),
        sum_or_zero("_v", MONEY).alias("amount"),
        F.count_distinct("CodigoAluno").alias("students"),
    )


def upcoming_receipts_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected receipts per branch and due month after the latest overdue date."""
    r = Reports(spark, tables_dir)
    cutoff = r.debts.agg(F.max("DataVencimento")).scalar()
    rows = r.receivables.where(F.col("DataVencimento") > cutoff).select(
        "Unidade", "CodigoAluno", "DataVencimento",
        parse_money_strict("Saldo", "receivable Saldo").alias("_v"),
    )
    return rows.groupBy(
        "Unidade", F.year("DataVencimento").alias("year"), F.month("DataVencimento").alias("month")
    ).agg(
        sum_or_zero("_v", MONEY).alias("expected"),
        F.count(F.lit(1)).alias("charges"),
        F.count_distinct("CodigoAluno").alias("students"),
    )


def branch_financial_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per branch: paid, overdue and upcoming money, each student counted once."""
    r = Reports(spark, tables_dir)
    paid = summaries.paid(r.payments).select(
        "Unidade", "CodigoAluno", F.col("Valor_Pago").alias("paid"), F.lit(False).alias("_owes")
    )
    overdue = summaries.overdue(r.debts).select(
        "Unidade", "CodigoAluno", F.col("Valor_Vencido").alias("overdue"), F.lit(True).alias("_owes")
    )
    upcoming = summaries.upcoming(r.receivables, r.debts).select(
        "Unidade", "CodigoAluno", F.col("Valor_a_Pagar").alias("upcoming"), F.lit(False).alias("_owes")
    )
    rows = paid.unionByName(overdue, allowMissingColumns=True).unionByName(
        upcoming, allowMissingColumns=True
    )
    return rows.groupBy("Unidade").agg(
        sum_or_zero("paid", MONEY).alias("paid"),
        sum_or_zero("overdue", MONEY).alias("overdue"),
        sum_or_zero("upcoming", MONEY).alias("upcoming"),
        F.count_distinct("CodigoAluno").alias("students"),
        count_where(F.col("_owes")).alias("students_overdue"),
    )


def approx_payment_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of confirmed amounts per branch.

    percentile_approx keeps a bounded sketch per group (rank error at most
    rows/accuracy), so a branch of any size costs the same memory.
    """
    t = Tables(spark, tables_dir)
    rows = attach_branch_label(t.payment_ledger, t.branches).where(
        (F.col("Estado") == CONFIRMED) & F.col("Valor").isNotNull()
    ).select("Unidade", parse_money_strict("Valor", "ledger Valor").cast("double").alias("_v"))
    return rows.groupBy("Unidade").agg(
        F.count(F.lit(1)).alias("payments"),
        F.percentile_approx("_v", 0.5, accuracy).alias("p50"),
        F.percentile_approx("_v", 0.9, accuracy).alias("p90"),
    )


def debtor_contact_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Collections call list: each student with overdue money, with every
    name, phone and e-mail on their debt lines (sorted, never null)."""
    debts = Reports(spark, tables_dir).debts.where(
        F.col("Unidade").isNotNull() & F.col("CodigoAluno").isNotNull()
    )
    phone = F.trim("Telefones")
    email = F.lower(F.trim("Email"))
    per_student = debts.select(
        "Unidade", "CodigoAluno", "Parcela", "DataVencimento", "Nome",
        parse_money_strict("ValorDivida", "debt ValorDivida").alias("_v"),
        F.when(phone != "", phone).alias("_phone"),
        F.when(email != "", email).alias("_email"),
    ).groupBy("Unidade", "CodigoAluno").agg(
        sum_or_zero("_v", MONEY).alias("Valor_Vencido"),
        F.min("DataVencimento").alias("Data_Primeiro_Vencimento"),
        F.array_sort(F.collect_set("Nome")).alias("names"),
        F.array_sort(F.collect_set("_phone")).alias("phones"),
        F.array_sort(F.collect_set("_email")).alias("emails"),
    )
    return per_student.where(F.col("Valor_Vencido") > 0)


def payments_by_staff_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Who registered payment lines: lines, amount, payments and students per
    staff login and month of the line's date."""
    t = Tables(spark, tables_dir)
    lines = attach_branch_label(t.payment_detail, t.branches).select(
        "Unidade", "Usuario", "CodigoCobranca", "CodigoAluno",
        parse_date("Data").alias("_d"),
        parse_money_strict("Valor", "detail Valor").alias("_v"),
    )
    return lines.groupBy(
        "Unidade", "Usuario", F.year("_d").alias("year"), F.month("_d").alias("month")
    ).agg(
        F.count(F.lit(1)).alias("lines"),
        sum_or_zero("_v", MONEY).alias("amount"),
        F.count_distinct("CodigoCobranca").alias("payments"),
        F.count_distinct("CodigoAluno").alias("students"),
    )


def revenue_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Confirmed revenue by branch and year, with per-year subtotals and a total."""
    pay = _confirmed_paid(Reports(spark, tables_dir).payments).select(
        "Unidade", F.year("DataPagamento").alias("year"), "Valor"
    )
    rolled = pay.rollup("year", "Unidade").agg(
        sum_or_zero("Valor", MONEY).alias("revenue"),
        F.count(F.lit(1)).alias("payments"),
        F.grouping_id().alias("_level"),
    )
    level = (
        F.when(F.col("_level") == 0, F.lit("branch_year"))
        .when(F.col("_level") == 1, F.lit("year"))
        .otherwise(F.lit("total"))
    )
    return rolled.select(level.alias("level"), "Unidade", "year", "revenue", "payments")


# Age buckets of overdue charges, in days before the latest overdue date.
AGING_BUCKETS = [(0, 30, "0-30"), (31, 60, "31-60"), (61, 90, "61-90"), (91, 180, "91-180")]
AGING_OLDEST = "181+"
AGING_UNDATED = "sem data"


def revenue_by_course(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Confirmed revenue per branch, course (of the payment's detail line) and
    month of payment; a payment without a course forms its own group."""
    pay = _confirmed_paid(Reports(spark, tables_dir).payments)
    return pay.groupBy(
        "Unidade", "Curso", F.year("DataPagamento").alias("year"), F.month("DataPagamento").alias("month")
    ).agg(
        sum_or_zero("Valor", MONEY).alias("revenue"),
        F.count(F.lit(1)).alias("payments"),
        F.count_distinct("CodigoAluno").alias("students"),
    )


def overdue_aging(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overdue charges per branch by age: days from each due date to the
    latest overdue date in the data (the same cut-off as upcoming charges),
    in buckets 0-30, 31-60, 61-90, 91-180 and 181+; undated charges apart."""
    debts = Reports(spark, tables_dir).debts
    cutoff = summaries.latest_due(debts)
    age = F.datediff(cutoff, F.col("DataVencimento"))
    bucket = F.when(F.col("DataVencimento").isNull(), F.lit(AGING_UNDATED))
    for lo, hi, label in AGING_BUCKETS:
        bucket = bucket.when(age.between(lo, hi), F.lit(label))
    bucket = bucket.otherwise(F.lit(AGING_OLDEST))
    rows = debts.select(
        "Unidade", "CodigoAluno", bucket.alias("bucket"),
        parse_money_strict("ValorDivida", "debt ValorDivida").alias("_v"),
    )
    return rows.groupBy("Unidade", "bucket").agg(
        F.count(F.lit(1)).alias("charges"),
        sum_or_zero("_v", MONEY).alias("amount"),
        F.count_distinct("CodigoAluno").alias("students"),
    )


def _distinct_lines(t: Tables) -> DataFrame:
    """Detail lines without repeats: rows equal in all report cells and branch."""
    return t.payment_detail.select("branch_code", *DETAIL_COLUMNS).distinct()


def _ledger_firsts(t: Tables) -> DataFrame:
    """The first ledger row of each payment that has an id."""
    return first_in_source_order(
        t.payment_ledger.where(F.col("CodigoCobranca").isNotNull()),
        keys=["branch_code", "CodigoCobranca"],
        values=["Valor", "Estado", "FormaPagamento", "DataPagamento"],
    ).select(
        "branch_code",
        "CodigoCobranca",
        parse_money_strict("Valor", "ledger Valor").alias("Valor"),
        "Estado",
        "FormaPagamento",
        parse_date_strict("DataPagamento", "ledger DataPagamento").alias("DataRegistro"),
        F.lit(True).alias("in_ledger"),
    )


def payments_for_student(
    spark: SparkSession, tables_dir: str, unit: str | None = None, student: str | None = None
) -> DataFrame:
    """Every payment that names a student, in any state: what the student's detail lines
    say and what the ledger says. Without unit (the branch label) and student (the
    student code), the payments of every student."""
    t = Tables(spark, tables_dir)
    lines = attach_branch_label(_distinct_lines(t), t.branches)
    if unit is not None:
        lines = lines.where(F.col("Unidade") == unit)
    if student is not None:
        lines = lines.where(F.col("CodigoAluno") == student)
    per_payment = lines.groupBy("branch_code", "Unidade", "CodigoAluno", "CodigoCobranca").agg(
        F.count("*").alias("lines"),
        sum_or_zero(parse_money_strict("Valor", "detail Valor"), MONEY).alias("lines_amount"),
        F.array_sort(F.collect_set("Conceito")).alias("charges"),
        F.max(parse_date("Data")).alias("last_paid"),
    )
    return per_payment.join(_ledger_firsts(t), ["branch_code", "CodigoCobranca"], "left").select(
        "Unidade", "CodigoAluno", "CodigoCobranca", "lines", "lines_amount", "charges", "last_paid",
        F.coalesce("in_ledger", F.lit(False)).alias("in_ledger"),
        "Valor", "Estado", "FormaPagamento", "DataRegistro",
    )


def payment_amount_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments whose ledger amount is missing or differs from the sum of their lines."""
    t = Tables(spark, tables_dir)
    per_payment = _distinct_lines(t).groupBy("branch_code", "CodigoCobranca").agg(
        F.count("*").alias("lines"),
        sum_or_zero(parse_money_strict("Valor", "detail Valor"), MONEY).alias("lines_amount"),
    )
    both = _ledger_firsts(t).withColumnRenamed("Valor", "ledger_amount").join(
        per_payment, ["branch_code", "CodigoCobranca"]
    )
    differs = F.col("ledger_amount").isNull() | (F.col("ledger_amount") != F.col("lines_amount"))
    return attach_branch_label(both.where(differs), t.branches).select(
        "Unidade", "CodigoCobranca", "Estado", "ledger_amount", "lines", "lines_amount",
        (F.col("ledger_amount") - F.col("lines_amount")).cast(MONEY).alias("difference"),
    )


def largest_debtors_by_course(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k students with the largest debt per branch and course, interest left out.

    Equal debts go by student code; a missing course is one of its own. Every task keeps
    only its own k largest debts of a course before they meet.
    """
    owed = Reports(spark, tables_dir).debts.where("Unidade IS NOT NULL").select(
        "Unidade", "Curso", "CodigoAluno", "DataVencimento",
        parse_money_strict("ValorDivida", "debt ValorDivida").alias("owed"),
    )
    debts = owed.groupBy("Unidade", "Curso", "CodigoAluno").agg(
        F.sum("owed").cast(MONEY).alias("amount"),
        F.count(F.lit(1)).alias("charges"),
        F.min("DataVencimento").alias("oldest_due"),
    ).where("amount > 0")
    largest = Window.partitionBy("Unidade", "Curso").orderBy(F.desc("amount"), "CodigoAluno")
    return debts.withColumn("rank", F.row_number().over(largest)).where(F.col("rank") <= k).select(
        "Unidade", "Curso", "rank", "CodigoAluno", "amount", "charges", "oldest_due"
    )
