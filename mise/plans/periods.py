"""Distinct students in any period, from a stored summary of the attendance history.

The summary holds a mergeable sketch of the students present per branch and day, and one
per calendar month. A period is answered by merging the sketches of its whole months and
of the days left at its ends. The summary grows with branches and days, not with
attendance, and the history is not read again.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mise.plans.datasets import PRESENT
from mise.plans.reports import Reports
from mise.sources.datasets import output_root, publish, read_dataset, stage_parquet

SKETCHES = "alunos_presentes_esboco"
# Sketches of 2^14 registers have a standard error of 0.8%, so six of them make 5%.
REGISTERS_LOG2 = 14


def student_sketches(attendance_ds: DataFrame) -> DataFrame:
    """A sketch of the students present per Unidade and day (first = last) and month.

    The attendance is shuffled once, as daily sketches; months are merged from days.
    """
    present = attendance_ds.where(F.col("Unidade").isNotNull() & F.col("DataAula").isNotNull() & (F.col("Presente") == PRESENT))
    days = present.groupBy("Unidade", F.col("DataAula").alias("first")).agg(
        F.hll_sketch_agg("CodigoAluno", F.lit(REGISTERS_LOG2)).alias("sketch")
    )
    spans = F.array(F.struct("first", F.col("first").alias("last")), F.struct(F.trunc("first", "month").alias("first"), F.last_day("first").alias("last")))
    both = days.select("Unidade", "sketch", F.inline(spans))
    return both.groupBy("Unidade", "first", "last").agg(F.hll_union_agg("sketch").alias("sketch"))


def publish_student_sketches(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Publish the summary of a tables folder as a dataset of its own, and return it."""
    root = output_root(spark, output_dir)
    sketches = student_sketches(Reports(spark, tables_dir).attendance)
    publish(spark, root, SKETCHES, stage_parquet(sketches, root, SKETCHES, uuid.uuid4().hex[:8]))
    return read_dataset(spark, root, SKETCHES)


def trailing_years(sketches: DataFrame) -> list[tuple[dt.date, dt.date]]:
    """For each month from the first to the last in the summary, the year that ends with it."""
    first, last = sketches.agg(F.min("first"), F.max("last")).first()
    if first is None:
        return []
    ends = range(first.year * 12 + first.month, last.year * 12 + last.month + 1)  # months, each the one after the last day
    days = [dt.date(n // 12, n % 12 + 1, 1) for n in ends]
    return [(day.replace(year=day.year - 1), day - dt.timedelta(days=1)) for day in days]


def distinct_students(sketches: DataFrame, periods: Iterable[tuple[dt.date, dt.date]]) -> DataFrame:
    """Estimated distinct students present per branch and period, both days included.

    Only branches with somebody present in a period get a row for it. Estimates are within
    5% at six standard errors.
    """
    spark = sketches.sparkSession
    asked = sorted(set(periods))
    if not asked:
        return spark.createDataFrame([], "Unidade string, period_start date, period_end date, students_est double")
    each = F.array(*[F.struct(F.lit(a).alias("period_start"), F.lit(b).alias("period_end")) for a, b in asked])

    def used(period):
        def within(first, last):
            return (period["period_start"] <= first) & (last <= period["period_end"])

        # a day counts by itself only where its month is not wholly in the period
        month_within = within(F.trunc("first", "month"), F.last_day("first"))
        return within(F.col("first"), F.col("last")) & ((F.col("first") != F.col("last")) | ~month_within)

    parts = sketches.select("Unidade", "sketch", F.inline(F.filter(each, used)))
    return parts.groupBy("Unidade", "period_start", "period_end").agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).cast("double").alias("students_est")
    )


def distinct_students_any_period(
    spark: SparkSession, tables_dir: str, periods: Iterable[tuple[dt.date, dt.date]] | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish the summary and answer periods from it, by default the twelve months that
    end with each month of the history."""
    sketches = publish_student_sketches(spark, tables_dir, output_dir)
    return distinct_students(sketches, trailing_years(sketches) if periods is None else periods)
