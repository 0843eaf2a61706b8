"""Enrolment reports: headcount, flows, withdrawals, cycles and rosters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mise.functions import parse_date
from mise.operators import attach_branch_label, count_where, first_in_source_order
from mise.plans import datasets, summaries
from mise.plans.reports import Reports
from mise.schemas import ENROLMENT_COLUMNS
from mise.sources.tables import Tables


def _enabled():
    """Estado starts with 'hab', ignoring case; a null state is not enabled."""
    return F.coalesce(F.col("Estado").rlike(summaries.ENABLED_STATE), F.lit(False))


def active_headcount_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running headcount per branch and course: the daily net change of the
    enrolment flow accumulated up to each day (it inherits the flow's lost
    withdrawals, so it may go negative).

    The running sum is a window over the already aggregated daily rows, so a
    window partition holds one row per day of one course.
    """
    flow = Reports(spark, tables_dir).enrolment_flow
    upto = Window.partitionBy("Unidade", "Curso").orderBy("Data").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return flow.select(
        "Data", "Unidade", "Curso", "AlunosAtivos", F.sum("AlunosAtivos").over(upto).alias("headcount")
    )


def enrolment_flow_complete(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily enrolments and withdrawals per branch and course, keeping the
    days with withdrawals only."""
    flow = datasets.enrolment_flow(Reports(spark, tables_dir).enrolments, keep_lost_withdrawals=True)
    return flow.select("Data", "Unidade", "Curso", "Matriculas", "Baixas", F.col("AlunosAtivos").alias("net"))


def withdrawals_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Withdrawals per branch, course and month, with the mean days enrolled."""
    enr = Reports(spark, tables_dir).enrolments.where(F.col("DataBaixa").isNotNull())
    return enr.groupBy(
        "Unidade", "Curso", F.year("DataBaixa").alias("year"), F.month("DataBaixa").alias("month")
    ).agg(
        F.count(F.lit(1)).alias("withdrawals"),
        F.count_distinct("CodigoAluno").alias("students"),
        F.avg(F.datediff("DataBaixa", "DataMatricula")).alias("mean_days_enrolled"),
    )


def enrolments_by_cycle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enrolments per branch, course and cycle, enabled against other states."""
    enr = Reports(spark, tables_dir).enrolments
    agg = enr.groupBy("Unidade", "Curso", "Ciclo").agg(
        F.count(F.lit(1)).alias("enrolments"),
        count_where(_enabled()).alias("enabled"),
        F.count("DataBaixa").alias("withdrawn_dated"),
        F.count_distinct("CodigoAluno").alias("students"),
    )
    return agg.select(
        "Unidade", "Curso", "Ciclo", "enrolments", "enabled",
        (F.col("enrolments") - F.col("enabled")).alias("other"), "withdrawn_dated", "students",
    )


def class_roster_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per class, each enrolled student with enrolment state and kitchen
    attendance totals in that class."""
    r = Reports(spark, tables_dir)
    roster = r.enrolments.where(F.col("Turma").isNotNull()).groupBy("Unidade", "Turma", "CodigoAluno").agg(
        F.coalesce(F.bool_or(_enabled()), F.lit(False)).alias("enabled"),
        F.count(F.lit(1)).alias("enrolments"),
    )
    totals = summaries.attendance_totals(r.attendance).withColumnRenamed("NomeTurma", "Turma")
    return roster.join(totals, ["Unidade", "Turma", "CodigoAluno"], "left").select(
        "Unidade", "Turma", "CodigoAluno", "enabled", "enrolments", "Ausente", "Justificado", "Presente"
    )


def student_name_spellings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Students whose name is spelled in more than one way across enrolments."""
    enr = Reports(spark, tables_dir).enrolments.where(
        F.col("Nome").isNotNull() & F.col("Unidade").isNotNull() & F.col("CodigoAluno").isNotNull()
    )
    names = enr.select("Unidade", "CodigoAluno", "Nome").distinct()
    per_student = names.groupBy("Unidade", "CodigoAluno").agg(
        F.count(F.lit(1)).alias("spellings"),
        F.array_sort(F.collect_list("Nome")).alias("names"),
    )
    return per_student.where(F.col("spellings") >= 2)


def students_without_enrolment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Students who pay, owe or attend but have no enrolment on record."""
    t = Tables(spark, tables_dir)
    sources = {
        "in_payments": t.payment_detail,
        "in_debts": t.debt_report,
        "in_receivables": t.receivable_report,
        "in_attendance": t.attendance_report,
    }
    stacked = None
    for flag, table in sources.items():
        part = table.groupBy("branch_code", "CodigoAluno").agg(F.count(F.lit(1)).alias("_n")).select(
            "branch_code", "CodigoAluno", "_n", F.lit(flag).alias("_src")
        )
        stacked = part if stacked is None else stacked.unionByName(part)
    labelled = attach_branch_label(stacked, t.branches)
    enrolled = attach_branch_label(
        t.enrolment_report.select("branch_code", "CodigoAluno").distinct(), t.branches
    ).select("Unidade", "CodigoAluno")
    per_student = labelled.groupBy("Unidade", "CodigoAluno").agg(
        *[F.coalesce(F.bool_or(F.col("_src") == flag), F.lit(False)).alias(flag) for flag in sources],
        F.sum("_n").alias("rows"),
    )
    return per_student.join(enrolled, ["Unidade", "CodigoAluno"], "left_anti").select(
        "Unidade", "CodigoAluno", *sources, "rows"
    )


def enrolment_retention_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per branch and month of enrolment, how many enrolments are not yet withdrawn after
    each further month, up to the latest month on record."""
    t = Tables(spark, tables_dir)
    firsts = first_in_source_order(
        t.enrolment_report,
        keys=["branch_code", "Matricula"],
        values=[c for c in ENROLMENT_COLUMNS if c != "Matricula"],
    )
    enrolled = datasets.enrolments(firsts, t.branches).where(F.col("DataMatricula").isNotNull())
    last = enrolled.select(F.max(F.greatest("DataMatricula", "DataBaixa"))).scalar()

    def months(since, until):
        return (F.year(until) - F.year(since)) * 12 + F.month(until) - F.month(since)

    cohort = F.trunc("DataMatricula", "month").alias("cohort_month")
    left_after = F.greatest(months("DataMatricula", "DataBaixa"), F.when(F.col("DataBaixa").isNotNull(), 0))
    counted = enrolled.groupBy("Unidade", cohort, left_after.alias("after")).agg(F.count("*").alias("n"))
    # a cohort has at most one entry per month
    cohorts = counted.groupBy("Unidade", "cohort_month").agg(
        F.sum("n").alias("enrolled"),
        F.collect_list(F.when(F.col("after").isNotNull(), F.struct("after", "n"))).alias("left"),
    )
    by_month = cohorts.withColumn(
        "month_no", F.explode(F.sequence(F.lit(0), months("cohort_month", last)))
    )
    gone = F.expr("aggregate(filter(left, x -> x.after <= month_no), 0L, (sum, x) -> sum + x.n)")
    retained = F.col("enrolled") - gone
    return by_month.select(
        "Unidade", "cohort_month", "month_no", "enrolled", retained.alias("retained"),
        (retained / F.col("enrolled")).alias("rate"),
    )


def overlapping_enrolments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of enrolments of one student that run at the same time, and for how long.

    An enrolment runs from DataMatricula up to the day before DataBaixa, without one it
    still runs; its first row counts. The earlier of a pair comes first. An overlap of two
    that still run has no end. Pairs are looked for within a student only, and of those
    only the ones that overlap leave the join.
    """
    t = Tables(spark, tables_dir)
    first = first_in_source_order(
        t.enrolment_report, ["branch_code", "Matricula"], ["CodigoAluno", "Curso", "DataMatricula", "DataBaixa"]
    )
    runs = attach_branch_label(first, t.branches).select(
        "Unidade", "CodigoAluno", "Matricula", "Curso",
        parse_date("DataMatricula").alias("start"), parse_date("DataBaixa").alias("until"),
    ).where("start IS NOT NULL AND (until IS NULL OR until > start)")
    a, b = runs.alias("a"), runs.alias("b")
    earlier = F.struct("a.start", "a.Matricula") < F.struct("b.start", "b.Matricula")
    still_on = F.col("a.until").isNull() | (F.col("a.until") > F.col("b.start"))
    same = F.col("a.Unidade").eqNullSafe(F.col("b.Unidade")) & F.col("a.CodigoAluno").eqNullSafe(F.col("b.CodigoAluno"))
    both_until = F.least("a.until", "b.until")  # of two ends the earlier, of one that one
    return a.join(b, same & earlier & still_on).select(
        "a.Unidade", "a.CodigoAluno",
        F.col("a.Matricula").alias("Matricula_1"), F.col("a.Curso").alias("Curso_1"),
        F.col("b.Matricula").alias("Matricula_2"), F.col("b.Curso").alias("Curso_2"),
        F.col("b.start").alias("overlap_from"), both_until.alias("overlap_to"),
        F.date_diff(both_until, "b.start").alias("days"),
    )
