"""Withdrawal risk: learn from attendance which enrolments end in withdrawal.

Examples are enrolments (first row per branch and enrolment id in source
order, with a state). The label is "withdrawn": the state does not start
with 'hab'. Features come from the enrolment's date, course and class and
from its attendance in that class; the state and the withdrawal date are
never used. Enrolments whose id ends in 0 or 1 are held out: the model
never sees them, and they are scored.

Attendance is first aggregated per student-class (one shuffle, partial
aggregation), then joined to the enrolments, so the large table is never
joined row by row. Training is Spark MLlib gradient-boosted trees.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mise.operators import count_where, first_in_source_order
from mise.plans import datasets, summaries
from mise.plans.datasets import latest_lesson
from mise.plans.reports import Reports
from mise.schemas import ENROLMENT_COLUMNS
from mise.session import ensure_checkpoint_dir

HOLD_OUT_DIGITS = r"[01]$"
NUMERIC_FEATURES = [
    "lessons", "absent_rate", "present_rate", "excused_rate", "recent_absent_rate",
    "late_absent_rate", "days_since_last", "days_enrolled_to_first", "span_days",
    "enrol_month", "enrol_year",
]


def examples(reports: Reports) -> DataFrame:
    """One row per (Unidade, Matricula): the first enrolment row with a state."""
    raw = reports.tables.enrolment_report.where(F.col("Estado").isNotNull())
    firsts = first_in_source_order(
        raw, keys=["branch_code", "Matricula"], values=[c for c in ENROLMENT_COLUMNS if c != "Matricula"]
    )
    return datasets.enrolments(firsts, reports.branches).select(
        "Unidade", "Matricula", "CodigoAluno", "Curso", "Turma", "DataMatricula",
        (~F.coalesce(F.col("Estado").rlike(summaries.ENABLED_STATE), F.lit(False))).alias("withdrawn"),
    )


def class_attendance(reports: Reports) -> DataFrame:
    """Attendance features per (Unidade, CodigoAluno, NomeTurma).

    Absence rates overall, over the student-class's last 30 days of lessons,
    and over its last quarter of lessons by position; plus how long before
    the latest lesson anywhere the student-class was last seen.
    """
    keys = ["Unidade", "CodigoAluno", "NomeTurma"]
    att = reports.attendance.where(
        F.col("NomeTurma").isNotNull() & F.col("DataAula").isNotNull()
    ).select(*keys, "DataAula", "Presente")
    anchor = latest_lesson(reports.attendance)
    last = F.max("DataAula").over(Window.partitionBy(*keys))
    pos = F.percent_rank().over(Window.partitionBy(*keys).orderBy("DataAula"))
    marked = att.select(
        *keys, "DataAula", "Presente",
        (F.datediff(last, F.col("DataAula")) <= 30).alias("_recent"),
        (pos >= 0.75).alias("_late"),
    )
    absent = F.col("Presente") == "Ausente"
    agg = marked.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("lessons"),
        count_where(absent).alias("_abs"),
        count_where(F.col("Presente") == "Presente").alias("_pres"),
        count_where(F.col("Presente") == "Justificado").alias("_exc"),
        count_where(F.col("_recent")).alias("_n_recent"),
        count_where(F.col("_recent") & absent).alias("_abs_recent"),
        count_where(F.col("_late")).alias("_n_late"),
        count_where(F.col("_late") & absent).alias("_abs_late"),
        F.min("DataAula").alias("first_lesson"),
        F.max("DataAula").alias("last_lesson"),
    )
    n = F.col("lessons").cast("double")
    return agg.select(
        *keys, "lessons", "first_lesson",
        (F.col("_abs") / n).alias("absent_rate"),
        (F.col("_pres") / n).alias("present_rate"),
        (F.col("_exc") / n).alias("excused_rate"),
        (F.col("_abs_recent") / F.greatest(F.col("_n_recent"), F.lit(1))).alias("recent_absent_rate"),
        (F.col("_abs_late") / F.greatest(F.col("_n_late"), F.lit(1))).alias("late_absent_rate"),
        F.datediff(anchor, F.col("last_lesson")).alias("days_since_last"),
        F.datediff(F.col("last_lesson"), F.col("first_lesson")).alias("span_days"),
    )


def features(reports: Reports) -> DataFrame:
    ex = examples(reports)
    att = class_attendance(reports).withColumnRenamed("NomeTurma", "Turma")
    joined = ex.join(att, ["Unidade", "CodigoAluno", "Turma"], "left")
    return joined.select(
        "Unidade", "Matricula", "withdrawn", F.coalesce(F.col("Curso"), F.lit("?")).alias("Curso"),
        F.coalesce(F.col("lessons"), F.lit(0)).cast("double").alias("lessons"),
        *[F.coalesce(F.col(c), F.lit(-1.0)).cast("double").alias(c)
          for c in ["absent_rate", "present_rate", "excused_rate", "recent_absent_rate",
                    "late_absent_rate", "days_since_last", "span_days"]],
        F.coalesce(F.datediff("first_lesson", "DataMatricula"), F.lit(-1)).cast("double").alias("days_enrolled_to_first"),
        F.coalesce(F.month("DataMatricula"), F.lit(0)).cast("double").alias("enrol_month"),
        F.coalesce(F.year("DataMatricula"), F.lit(0)).cast("double").alias("enrol_year"),
        F.col("Matricula").rlike(HOLD_OUT_DIGITS).alias("held_out"),
    )


PRIOR_ENROLMENTS = 20  # a course with few enrolments stays close to the overall rate


def course_rates(train: DataFrame) -> DataFrame:
    """The share of withdrawn training enrolments per course, as one number, so that
    any number of course spellings can be told apart."""
    overall = train.select(F.avg("label")).scalar()
    smoothed = (F.sum("label") + overall * PRIOR_ENROLMENTS) / (F.count("*") + PRIOR_ENROLMENTS)
    return train.groupBy("Curso").agg(smoothed.alias("course_rate"))


def withdrawal_risk_model(spark: SparkSession, tables_dir: str, seed: int = 7) -> DataFrame:
    """Risk of withdrawal in [0, 1] for every held-out enrolment."""
    ensure_checkpoint_dir(spark)
    data = features(Reports(spark, tables_dir)).checkpoint()
    train = data.where(~F.col("held_out")).withColumn("label", F.col("withdrawn").cast("double"))
    rates = course_rates(train).checkpoint()

    def rated(rows: DataFrame) -> DataFrame:
        # a course without training rows counts as -1, like other unknown features
        return rows.join(rates, "Curso", "left").fillna(-1.0, ["course_rate"])

    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=[*NUMERIC_FEATURES, "course_rate"], outputCol="features"),
        GBTClassifier(labelCol="label", featuresCol="features", maxIter=20, maxDepth=4,
                      maxBins=64, seed=seed),
    ])
    model = pipeline.fit(rated(train))
    scored = model.transform(rated(data.where(F.col("held_out"))))
    return scored.select(
        "Unidade", "Matricula", "withdrawn",
        vector_to_array("probability")[1].alias("risk"),
    )
