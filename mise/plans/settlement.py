"""What students' payments cover: their debts, and the lessons they attend."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mise.functions import parse_date, parse_date_strict, parse_money_strict
from mise.operators import attach_branch_label, first_in_source_order, not_equal_keep_null, spread_by, sum_or_zero
from mise.operators.allocation import spend_in_order
from mise.plans.datasets import INTEREST_CONCEPT, PRESENT, attendance
from mise.plans.summaries import CONFIRMED, STUDENT
from mise.schemas import DEBT_COLUMNS, MONEY
from mise.sources.tables import Tables


def credited_payments(t: Tables) -> DataFrame:
    """Each confirmed payment once, with the student who is credited with it.

    A payment is (branch_code, CodigoCobranca); its first ledger row counts, and its first
    detail line names the student and the day of payment (Data). Payments without an id
    or a student are left out. Both tables are reduced before they are shuffled.
    """
    keys, has_id = ["branch_code", "CodigoCobranca"], F.col("CodigoCobranca").isNotNull()
    booked = first_in_source_order(t.payment_ledger.where(has_id), keys, ["Estado", "Valor", "Saldo", "DataPagamento"])
    lines = first_in_source_order(t.payment_detail.where(has_id), keys, ["CodigoAluno", "Data"])
    payments = booked.where(F.col("Estado") == CONFIRMED).join(lines.where("CodigoAluno IS NOT NULL"), keys)
    return attach_branch_label(payments, t.branches)


def debt_settlement_fifo(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which payment settles which overdue charge when the unassigned rest (Saldo) of each
    student's confirmed payments is spent on their charges, oldest first.

    Payments go by the ledger's date, undated ones last, then by id; charges by due date,
    undated ones last, then in source order. A charge delivered more than once counts
    once. Per student the amounts add up to all credit or all debt, whichever is less.
    """
    t = Tables(spark, tables_dir)
    paid_on = parse_date_strict("DataPagamento", "ledger DataPagamento")
    credits = credited_payments(t).select(
        *STUDENT,
        parse_money_strict("Saldo", "ledger Saldo").alias("amount"),
        F.struct(paid_on.isNull(), paid_on, F.col("CodigoCobranca").alias("id")).alias("credit"),
    )
    charges = t.debt_report.where(not_equal_keep_null("Conceito", INTEREST_CONCEPT))
    charges = charges.groupBy("branch_code", *DEBT_COLUMNS).agg(F.min(F.struct("src_file", "src_pos")).alias("source"))
    due = parse_date("DataVencimento")
    charges = attach_branch_label(charges, t.branches).select(
        *STUDENT,
        parse_money_strict("ValorDivida", "debt ValorDivida").alias("amount"),
        F.struct(due.isNull(), due.alias("due"), "source").alias("charge"),
    )
    settled = spend_in_order(credits.where("amount > 0"), charges.where("amount > 0"), STUDENT)
    return settled.select(
        *STUDENT,
        F.col("credit.id").alias("CodigoCobranca"),
        "charge.source.*",
        F.col("charge.due").alias("DataVencimento"),
        F.col("amount").cast(MONEY).alias("amount"),
    )


def lesson_payment_standing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every lesson of a student with their latest confirmed payment up to that day.

    A lesson counts once, as attended when any of its rows says so. Payments of one day
    are added up. Lessons and payments are laid on one time line per student, where each
    lesson takes the last payment before it, so neither is joined to the other.
    """
    t = Tables(spark, tables_dir)
    lesson = ["NomeTurma", "HorarioAula"]
    lessons = attendance(t.attendance_report, t.branches).where("Unidade IS NOT NULL AND DataAula IS NOT NULL").select(
        *STUDENT, F.col("DataAula").alias("day"), *lesson, F.lit(True).alias("is_lesson"),
        F.coalesce(F.col("Presente").contains(PRESENT), F.lit(False)).alias("present"),
    )
    payments = credited_payments(t).select(
        *STUDENT, parse_date("Data").alias("day"), parse_money_strict("Valor", "ledger Valor").alias("paid"),
        F.lit(False).alias("is_lesson"),
    ).where("Unidade IS NOT NULL AND day IS NOT NULL")
    events = spread_by(lessons.unionByName(payments, allowMissingColumns=True), STUDENT)
    days = events.groupBy(*STUDENT, "day", "is_lesson", *lesson).agg(
        F.max("present").alias("present"), sum_or_zero("paid", MONEY).alias("paid")
    )
    payment = F.when(~F.col("is_lesson"), F.struct("day", "paid"))
    so_far = Window.partitionBy(*STUDENT).orderBy("day").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    standing = days.withColumn("last", F.last(payment, ignorenulls=True).over(so_far)).where("is_lesson")
    return standing.select(
        *STUDENT, "NomeTurma", F.col("day").alias("DataAula"), "HorarioAula", "present",
        F.col("last.day").alias("last_payment"),
        F.col("last.paid").alias("last_amount"),
        F.date_diff("day", "last.day").alias("days_since"),
    )
