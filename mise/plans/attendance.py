"""Attendance reports: rates, shifts, daily series, roll calls, teaching
load, rooms, students at risk, absence streaks and distinct-student sketches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mise.operators import count_where
from mise.plans import datasets, summaries
from mise.plans.datasets import KITCHEN_ROOM, PRESENT, RECENT_DAYS, latest_lesson
from mise.plans.reports import Reports
from mise.schemas import ATTENDANCE_COLUMNS

STATUSES = ("Presente", "Ausente", "Justificado")


def _status_is(value: str):
    return F.col("Presente") == value


def _kitchen():
    return F.col("SalaAula").contains(KITCHEN_ROOM)


def _class_marks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kitchen attendance of a named class with a known status."""
    return Reports(spark, tables_dir).attendance.where(
        _kitchen() & F.col("NomeTurma").isNotNull()
        & F.col("Presente").isin("Presente", "Ausente", "Justificado")
    )


def attendance_rate_by_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kitchen attendance rate per branch and class."""
    att = _class_marks(spark, tables_dir)
    agg = att.groupBy("Unidade", "NomeTurma").agg(
        F.count(F.lit(1)).alias("marked"),
        count_where(_status_is("Presente")).alias("present"),
        count_where(_status_is("Ausente")).alias("absent"),
        F.count_distinct("CodigoAluno").alias("students"),
    )
    return agg.withColumn("rate", F.col("present").cast("double") / F.col("marked").cast("double"))


def attendance_by_shift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Marks per branch, shift and status across all rooms."""
    att = Reports(spark, tables_dir).attendance
    return att.groupBy("Unidade", "Turno", "Presente").agg(
        F.count(F.lit(1)).alias("marks"),
        F.count_distinct("CodigoAluno").alias("students"),
        F.count_distinct(F.struct("NomeTurma", "DataAula", "HorarioAula")).alias("lessons"),
    )


def branch_daily_attendance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily series per branch: marks, presences, absences, students, classes."""
    att = Reports(spark, tables_dir).attendance.where(F.col("DataAula").isNotNull())
    return att.groupBy("Unidade", "DataAula").agg(
        F.count(F.lit(1)).alias("marks"),
        count_where(_status_is("Presente")).alias("present"),
        count_where(_status_is("Ausente")).alias("absent"),
        F.count_distinct("CodigoAluno").alias("students"),
        F.count_distinct("NomeTurma").alias("classes"),
    )


def lesson_roll_call(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One line per lesson (branch, class, date, time) with its marks."""
    att = Reports(spark, tables_dir).attendance.where(
        F.col("NomeTurma").isNotNull() & F.col("DataAula").isNotNull()
    )
    return att.groupBy("Unidade", "NomeTurma", "DataAula", "HorarioAula").agg(
        F.min("SalaAula").alias("SalaAula"),
        F.count(F.lit(1)).alias("marked"),
        count_where(_status_is("Presente")).alias("present"),
        count_where(_status_is("Ausente")).alias("absent"),
        count_where(_status_is("Justificado")).alias("justified"),
        F.count_distinct("CodigoAluno").alias("students"),
    )


def lessons_per_professor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lessons, marks and students per professor, branch and month."""
    att = Reports(spark, tables_dir).attendance.where(
        F.col("Professor").isNotNull() & F.col("DataAula").isNotNull()
    )
    return att.groupBy(
        "Unidade", "Professor", F.year("DataAula").alias("year"), F.month("DataAula").alias("month")
    ).agg(
        F.count_distinct(F.struct("CodigoTurma", "DataAula", "HorarioAula")).alias("lessons"),
        F.count(F.lit(1)).alias("marks"),
        F.count_distinct("CodigoAluno").alias("students"),
    )


def kitchen_room_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Use of each kitchen room per branch and month."""
    att = Reports(spark, tables_dir).attendance.where(_kitchen() & F.col("DataAula").isNotNull())
    return att.groupBy(
        "Unidade", "SalaAula", F.year("DataAula").alias("year"), F.month("DataAula").alias("month")
    ).agg(
        F.count_distinct(F.struct("NomeTurma", "DataAula", "HorarioAula")).alias("lessons"),
        F.count_distinct("DataAula").alias("days"),
        F.count(F.lit(1)).alias("marks"),
        count_where(_status_is("Presente")).alias("present"),
    )


def attendance_status_pivot(
    spark: SparkSession, tables_dir: str, statuses: Sequence[str] = STATUSES
) -> DataFrame:
    """Per student and class, how often each attendance status was marked.

    The named statuses, by default the three that reports define, have a column each, lessons without a
    status are counted in `sem_status`, and every other text, however many there are,
    in the map `outros` from text to count.
    """
    keys = ["Unidade", "CodigoAluno", "NomeTurma"]
    att = Reports(spark, tables_dir).attendance.where(
        F.col("Unidade").isNotNull() & F.col("CodigoAluno").isNotNull() & F.col("NomeTurma").isNotNull()
    )
    status = F.col("Presente")
    counted = att.groupBy(*keys, "Presente").agg(F.count("*").alias("n"))
    other = F.when(status.isNotNull() & ~status.isin(*statuses), F.struct("Presente", "n"))

    def total(of: Column) -> Column:
        return F.coalesce(F.sum(F.when(of, F.col("n"))), F.lit(0))

    return counted.groupBy(*keys).agg(
        *[total(status == s).alias(s) for s in statuses],
        total(status.isNull()).alias("sem_status"),
        F.map_from_entries(F.collect_list(other)).alias("outros"),
    )


def students_at_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Students with an active professional contract and no kitchen presence
    in the latest 31 days, with their last kitchen presence ever."""
    r = Reports(spark, tables_dir)
    active = summaries.active_contracts(r.enrolments)
    anchor = latest_lesson(r.attendance)
    present = r.attendance.where(_kitchen() & F.col("Presente").contains(PRESENT))
    per_student = present.groupBy("Unidade", "CodigoAluno").agg(
        F.max("DataAula").alias("last_presence"),
        F.bool_or(F.coalesce(F.col("DataAula") >= F.date_sub(anchor, RECENT_DAYS), F.lit(False))).alias("_recent"),
    )
    joined = active.join(per_student, ["Unidade", "CodigoAluno"], "left")
    return joined.where(~F.coalesce(F.col("_recent"), F.lit(False))).select(
        "Unidade", "CodigoAluno", "Contratos_ativos", "last_presence"
    )


def absence_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per student and class, the longest and the current run of consecutive
    kitchen absences (identical report rows count once).

    One window per student-class carries a running count of the rows that
    are not absences; it is constant along a run of absences, so it names
    the run. The run lengths and the final run (the one with the highest
    count, which holds the last row) are then plain aggregations that reuse
    the window's partitioning, so the whole job shuffles once after the
    de-duplication. A window partition holds the lessons of one class.
    """
    keys = ["Unidade", "CodigoAluno", "NomeTurma"]
    r = Reports(spark, tables_dir)
    distinct_rows = r.tables.attendance_report.dropDuplicates(ATTENDANCE_COLUMNS + ["branch_code"])
    att = datasets.attendance(distinct_rows, r.branches).where(
        F.col("Unidade").isNotNull() & F.col("CodigoAluno").isNotNull()
        & F.col("NomeTurma").isNotNull() & F.col("DataAula").isNotNull() & _kitchen()
    )
    absent = F.coalesce(F.col("Presente") == "Ausente", F.lit(False))
    order = [F.col("DataAula").asc_nulls_first(), F.col("HorarioAula").asc_nulls_first(),
             F.col("Presente").asc_nulls_first()]
    upto = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    marked = att.select(
        *keys, absent.alias("_absent"), F.count_if(~absent).over(upto).alias("_run"),
    )
    runs = marked.groupBy(*keys, "_run").agg(
        F.count(F.lit(1)).alias("_rows"), F.count_if("_absent").alias("_len")
    )
    return runs.groupBy(*keys).agg(
        F.sum("_rows").alias("lessons"),
        F.max("_len").cast("bigint").alias("longest_run"),
        F.max_by("_len", "_run").cast("bigint").alias("current_run"),
    )


def approx_distinct_students_by_month(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct students present per branch and month (HyperLogLog++,
    relative standard deviation `rsd`), a fixed-size sketch per group."""
    att = Reports(spark, tables_dir).attendance.where(
        F.col("DataAula").isNotNull() & _status_is("Presente")
    )
    return att.groupBy(
        "Unidade", F.year("DataAula").alias("year"), F.month("DataAula").alias("month")
    ).agg(F.approx_count_distinct("CodigoAluno", rsd).cast("double").alias("students_est"))


def attendance_without_enrolment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Students marked in a class they have no enrolment for."""
    r = Reports(spark, tables_dir)
    marks = r.attendance.where(F.col("NomeTurma").isNotNull()).groupBy(
        "Unidade", "CodigoAluno", "NomeTurma"
    ).agg(
        F.count(F.lit(1)).alias("marks"),
        F.min("DataAula").alias("first_lesson"),
        F.max("DataAula").alias("last_lesson"),
    )
    enrolled_classes = r.enrolments.where(F.col("Turma").isNotNull()).select(
        "Unidade", "CodigoAluno", F.col("Turma").alias("NomeTurma")
    ).distinct()
    students = r.enrolments.select("Unidade", "CodigoAluno").distinct().withColumn("known_student", F.lit(True))
    missing = marks.join(enrolled_classes, ["Unidade", "CodigoAluno", "NomeTurma"], "left_anti")
    return missing.join(students, ["Unidade", "CodigoAluno"], "left").select(
        "Unidade", "CodigoAluno", "NomeTurma", "marks", "first_lesson", "last_lesson",
        F.coalesce(F.col("known_student"), F.lit(False)).alias("known_student"),
    )


def attendance_breaks(spark: SparkSession, tables_dir: str, min_strength: float = 10.83) -> DataFrame:
    """Classes whose attendance changed for good, and the lesson date from which it did.

    Every date of a class splits its marks in two. The break is the date whose two rates
    differ most, measured by the chi-squared statistic; 10.83 is exceeded by chance once in
    a thousand splits. Marks are counted per date first, so a class has a row per date in
    the running sums.
    """
    class_ = ["Unidade", "NomeTurma"]
    days = _class_marks(spark, tables_dir).where("DataAula IS NOT NULL").groupBy(*class_, "DataAula").agg(
        F.count(F.lit(1)).alias("marks"), count_where(_status_is("Presente")).alias("present")
    )
    earlier = Window.partitionBy(*class_).orderBy("DataAula").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*class_)
    splits = days.select(
        *class_, "DataAula",
        F.sum("marks").over(earlier).alias("m1"), F.sum("present").over(earlier).alias("p1"),
        F.sum("marks").over(whole).alias("m"), F.sum("present").over(whole).alias("p"),
    ).where("m1 IS NOT NULL AND p > 0 AND p < m").selectExpr("*", "m - m1 AS m2", "p - p1 AS p2")
    number = {c: F.col(c).cast("double") for c in ("m", "m1", "m2", "p")}
    apart = (F.col("p1") * F.col("m2") - F.col("p2") * F.col("m1")).cast("double")
    # m and p are the same for all dates of a class, so they don't decide between them
    contrast = apart * apart / (number["m1"] * number["m2"])
    strength = contrast * number["m"] / (number["p"] * (number["m"] - number["p"]))
    dated = F.struct("DataAula", "m1", "m2", "p1", "p2", strength.alias("strength"))
    best = splits.groupBy(*class_).agg(F.min_by(dated, F.struct(-contrast, "DataAula")).alias("b"))
    return best.where(F.col("b.strength") >= min_strength).select(
        *class_,
        F.col("b.DataAula").alias("break_on"),
        F.col("b.m1").alias("marks_before"),
        F.col("b.m2").alias("marks_after"),
        (F.col("b.p1") / F.col("b.m1")).alias("rate_before"),
        (F.col("b.p2") / F.col("b.m2")).alias("rate_after"),
        "b.strength",
    )
