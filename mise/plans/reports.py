"""Typed report datasets of one tables folder, built in-plan (not published),
and the per-student summaries as queries of (spark, tables_dir)."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from mise.plans import datasets, summaries
from mise.sources.tables import Tables


class Reports:
    """Lazily typed report datasets over the tables of one folder, of all
    branches or of some."""

    def __init__(self, spark: SparkSession, tables_dir: str, branch_codes: Sequence[int] | None = None):
        self.spark = spark
        self.tables = Tables(spark, tables_dir, branch_codes)

    @cached_property
    def branches(self) -> DataFrame:
        return self.tables.branches

    @cached_property
    def payments(self) -> DataFrame:
        t = self.tables
        return datasets.payments(t.payment_ledger, t.payment_detail, self.branches)

    @cached_property
    def debts(self) -> DataFrame:
        return datasets.debts(self.tables.debt_report, self.branches)

    @cached_property
    def receivables(self) -> DataFrame:
        return datasets.receivables(self.tables.receivable_report, self.branches)

    @cached_property
    def enrolments(self) -> DataFrame:
        return datasets.enrolments(self.tables.enrolment_report, self.branches)

    @cached_property
    def attendance(self) -> DataFrame:
        return datasets.attendance(self.tables.attendance_report, self.branches)

    @cached_property
    def enrolment_flow(self) -> DataFrame:
        return datasets.enrolment_flow(self.enrolments)

    @cached_property
    def attendance_summary(self) -> DataFrame:
        return datasets.attendance_summary(self.attendance)


def summary_paid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per student: confirmed amount paid, number of payments, last payment date."""
    return summaries.paid(Reports(spark, tables_dir).payments)


def summary_overdue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per student: overdue amount, overdue instalments, earliest due date."""
    return summaries.overdue(Reports(spark, tables_dir).debts)


def summary_upcoming(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per student: what is due after the latest overdue date."""
    r = Reports(spark, tables_dir)
    return summaries.upcoming(r.receivables, r.debts)


def summary_active_contracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per student: enabled enrolments in the long professional courses."""
    return summaries.active_contracts(Reports(spark, tables_dir).enrolments)


def summary_last_presence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per student and class: last kitchen presence and latest lesson recorded."""
    return summaries.last_presence(Reports(spark, tables_dir).attendance)


def summary_attendance_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per student and class: all-time kitchen absent, excused and present counts."""
    return summaries.attendance_totals(Reports(spark, tables_dir).attendance)


def summary_attendance_30d(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per student and class: kitchen counts over the latest 31 days."""
    return summaries.attendance_recent(Reports(spark, tables_dir).attendance)


def student_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per student and class: names, contracts, attendance and money, built
    in one plan without publishing (see refresh.build_student_overview)."""
    r = Reports(spark, tables_dir)
    return summaries.student_overview(
        r.enrolments, r.attendance_summary, r.payments, r.debts, r.receivables
    )


# The loaders take branch codes to load those branches only.


def load_payment_ledger(
    spark: SparkSession, tables_dir: str, branch_codes: Sequence[int] | None = None
) -> DataFrame:
    """The payment ledger typed, with branch label and payment key."""
    r = Reports(spark, tables_dir, branch_codes)
    return datasets.typed_ledger(r.tables.payment_ledger, r.branches)


def load_payment_detail(
    spark: SparkSession, tables_dir: str, branch_codes: Sequence[int] | None = None
) -> DataFrame:
    """Payment detail lines typed, with branch label and payment key."""
    r = Reports(spark, tables_dir, branch_codes)
    return datasets.typed_detail(r.tables.payment_detail, r.branches)


def load_debts(
    spark: SparkSession, tables_dir: str, branch_codes: Sequence[int] | None = None
) -> DataFrame:
    """The debt report typed, interest lines included."""
    r = Reports(spark, tables_dir, branch_codes)
    return datasets.typed_debts(r.tables.debt_report, r.branches)


def load_receivables(
    spark: SparkSession, tables_dir: str, branch_codes: Sequence[int] | None = None
) -> DataFrame:
    """The receivable report typed, interest lines included."""
    r = Reports(spark, tables_dir, branch_codes)
    return datasets.typed_receivables(r.tables.receivable_report, r.branches)


def load_enrolments(
    spark: SparkSession, tables_dir: str, branch_codes: Sequence[int] | None = None
) -> DataFrame:
    """The enrolment report typed (the det_alunos_curso rows, not published)."""
    return Reports(spark, tables_dir, branch_codes).enrolments


def load_attendance(
    spark: SparkSession, tables_dir: str, branch_codes: Sequence[int] | None = None
) -> DataFrame:
    """The attendance report typed with lesson shift (acad_frequencia rows, not published)."""
    return Reports(spark, tables_dir, branch_codes).attendance
