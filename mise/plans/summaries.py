"""Per-student and per-student-class summaries behind the student overview.

Every summary groups on non-null keys only. Sums of an all-null group are 0;
counts count non-null values; a student or class without qualifying rows
gets no row at all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mise import schemas
from mise.functions import parse_int_strict, parse_money_strict
from mise.operators import count_where, sum_or_zero
from mise.plans.datasets import (
    ATTENDANCE_STATUSES,
    PRESENT,
    RECENT_DAYS,
    attendance_summary,
    kitchen_rows,
    latest_lesson,
)

STUDENT = ["Unidade", "CodigoAluno"]
STUDENT_CLASS = ["Unidade", "CodigoAluno", "NomeTurma"]
CONFIRMED = "confirmado"
# Enabled enrolment state and long professional courses, both matched as
# case-insensitive regular expressions (Unicode-aware folding).
ENABLED_STATE = r"(?iu)^hab"
LONG_COURSES = r"(?iu)(gastronomia|cozinheiro|confeitaria.pro)"


def _keys_present(df: DataFrame, keys: list[str]) -> DataFrame:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return df.where(cond)


def paid(payments_ds: DataFrame) -> DataFrame:
    """Confirmed payments per student: amount, number of payments, last date.

    Unmatched ledger rows have no student and are left out.
    """
    rows = _keys_present(payments_ds.where(F.col("Estado") == CONFIRMED), STUDENT)
    return rows.groupBy(*STUDENT).agg(
        sum_or_zero("Valor", schemas.MONEY).alias("Valor_Pago"),
        F.count("CodigoCobranca").alias("Qt_Pagamentos"),
        F.max("DataPagamento").alias("Data_Ultimo_Pago"),
    )


def overdue(debts_ds: DataFrame) -> DataFrame:
    """Overdue amount, instalments and earliest due date per student."""
    rows = _keys_present(debts_ds, STUDENT).select(
        *STUDENT, "Parcela", "DataVencimento",
        parse_money_strict("ValorDivida", "debt ValorDivida").alias("_amount"),
    )
    return rows.groupBy(*STUDENT).agg(
        sum_or_zero("_amount", schemas.MONEY).alias("Valor_Vencido"),
        F.count("Parcela").alias("Qt_Parcelas_Vencidas"),
        F.min("DataVencimento").alias("Data_Primeiro_Vencimento"),
    )


def latest_due(debts_ds: DataFrame) -> Column:
    """Latest due date of all debts, as a scalar subquery."""
    return debts_ds.agg(F.max("DataVencimento")).scalar()


def upcoming(receivables_ds: DataFrame, debts_ds: DataFrame, cutoff: Column | None = None) -> DataFrame:
    """What each student still has to pay after the latest overdue date.

    The cut-off K is the latest due date of all debts (a scalar subquery over
    every branch); only charges due strictly after it count, and with no
    dated debt nothing does. The typical instalment is the most frequent
    amount, the smallest among ties. `cutoff` overrides K.
    """
    cutoff = latest_due(debts_ds) if cutoff is None else cutoff
    rows = _keys_present(receivables_ds.where(F.col("DataVencimento") > cutoff), STUDENT).select(
        *STUDENT, "DataVencimento",
        parse_money_strict("Saldo", "receivable Saldo").alias("_amount"),
        parse_int_strict("Parcela", "receivable Parcela").alias("_instalment"),
    )
    return rows.groupBy(*STUDENT).agg(
        sum_or_zero("_amount", schemas.MONEY).alias("Valor_a_Pagar"),
        F.mode("_amount", deterministic=True).cast(schemas.MONEY).alias("Parcela_Contrato"),
        F.count("_instalment").alias("Qt_Parcelas_A_Vencer"),
        F.max("_instalment").alias("Qt_Total_Parcelas"),
        F.min("DataVencimento").alias("Data_Proximo_Vencimento"),
    )


def active_contracts(enrolments_ds: DataFrame) -> DataFrame:
    """Enabled enrolments in the long professional courses, per student."""
    rows = _keys_present(
        enrolments_ds.where(F.col("Estado").rlike(ENABLED_STATE) & F.col("Curso").rlike(LONG_COURSES)),
        STUDENT,
    )
    return rows.groupBy(*STUDENT).agg(F.count("Matricula").alias("Contratos_ativos"))


def last_presence(attendance_ds: DataFrame) -> DataFrame:
    """Last kitchen lesson attended per student-class, and the latest lesson
    recorded anywhere."""
    anchor = latest_lesson(attendance_ds)
    rows = kitchen_rows(attendance_ds).where(F.col("Presente").contains(PRESENT))
    return rows.groupBy(*STUDENT_CLASS).agg(
        F.max("DataAula").alias("UltimaPresenca")
    ).select(*STUDENT_CLASS, "UltimaPresenca", anchor.alias("UltimaFreqLancada"))


def attendance_totals(attendance_ds: DataFrame) -> DataFrame:
    """All-time kitchen counts of absent, excused and present per student-class."""
    return kitchen_rows(attendance_ds).groupBy(*STUDENT_CLASS).agg(
        *[count_where(F.col("Presente") == s).alias(s) for s in ATTENDANCE_STATUSES]
    )


def attendance_recent(attendance_ds: DataFrame) -> DataFrame:
    """Kitchen counts over the 31 days ending at the latest lesson recorded."""
    anchor = latest_lesson(attendance_ds)
    rows = kitchen_rows(attendance_ds).where(F.col("DataAula") >= F.date_sub(anchor, RECENT_DAYS))
    names = dict(zip(ATTENDANCE_STATUSES, schemas.ATTENDANCE_30D_COLUMNS))
    return rows.groupBy(*STUDENT_CLASS).agg(
        *[count_where(F.col("Presente") == s).alias(names[s]) for s in ATTENDANCE_STATUSES]
    )


def student_overview(
    enrolments_ds: DataFrame,
    attendance_summary_ds: DataFrame,
    payments_ds: DataFrame,
    debts_ds: DataFrame,
    receivables_ds: DataFrame,
    cutoff: Column | None = None,
) -> DataFrame:
    """resumo_alunos_turma: per student, every name spelling times every
    class, with contracts, attendance and money.

    The four parts that are unique per student (contracts, paid, overdue,
    upcoming) are stacked and grouped once instead of chained outer joins,
    which saves a shuffle per part. Names and classes repeat per student, so
    they need real full outer joins; the money columns repeat with them.
    """
    # Partitioned by student, the distinct names need no second shuffle for
    # the join below.
    names = enrolments_ds.select(*STUDENT, "Nome").repartition(*STUDENT).distinct()
    parts = [
        active_contracts(enrolments_ds),
        paid(payments_ds),
        overdue(debts_ds),
        upcoming(receivables_ds, debts_ds, cutoff),
    ]
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p, allowMissingColumns=True)
    measures = ["Contratos_ativos"] + schemas.PAID_MEASURES + schemas.OVERDUE_MEASURES + schemas.UPCOMING_MEASURES
    per_student = stacked.groupBy(*STUDENT).agg(*[F.max(m).alias(m) for m in measures])
    classes = attendance_summary_ds.select(*STUDENT, *schemas.ATTENDANCE_SUMMARY_COLUMNS[2:])
    # Names and per-student parts share their partitioning, so they join in
    # place; full outer joins on one key give the same rows in any order.
    joined = names.join(per_student, STUDENT, "full").join(classes, STUDENT, "full")
    return joined.select(*schemas.OVERVIEW_COLUMNS)


__all__ = [
    "active_contracts",
    "attendance_recent",
    "attendance_summary",
    "attendance_totals",
    "last_presence",
    "overdue",
    "paid",
    "student_overview",
    "upcoming",
]
