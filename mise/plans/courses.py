"""Which courses people take one after another."""

from __future__ import annotations

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mise.plans.identity import student_identity_links
from mise.plans.reports import Reports
from mise.session import ensure_checkpoint_dir


def course_beginnings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(person, course, day): when each person first enrolled in a course.

    Student codes linked by document or e-mail are one person. Courses are compared
    without case and outer blanks.
    """
    student = ["Unidade", "CodigoAluno"]
    enrolled = Reports(spark, tables_dir).enrolments.where("DataMatricula IS NOT NULL").select(
        *student, F.lower(F.trim("Curso")).alias("course"), "DataMatricula"
    ).where("course <> ''")
    persons = student_identity_links(spark, tables_dir).select(*student, F.struct("person_key").alias("linked"))
    alone = F.concat_ws("|", F.coalesce("Unidade", F.lit("")), "CodigoAluno")
    person = F.coalesce("linked.person_key", alone)
    return enrolled.join(persons, student, "left").groupBy(person.alias("person"), "course").agg(
        F.min("DataMatricula").alias("day")
    )


def course_paths(spark: SparkSession, tables_dir: str, min_share: float = 0.01) -> DataFrame:
    """Sequences of courses that at least min_share of the people with two courses or more
    began in that order, on different days and with others in between or not."""
    ensure_checkpoint_dir(spark)
    days = course_beginnings(spark, tables_dir).groupBy("person", "day").agg(F.sort_array(F.collect_list("course")).alias("courses"))
    people = days.groupBy("person").agg(F.array_sort(F.collect_list(F.struct("day", "courses"))).alias("days"))
    sequences = people.select(F.col("days.courses").alias("sequence")).where(F.size(F.flatten("sequence")) >= 2).checkpoint()
    total, longest = sequences.agg(F.count(F.lit(1)), F.coalesce(F.max(F.size(F.flatten("sequence"))), F.lit(1))).first()
    # the least share is tested below, exactly; here rounding must not lose a path
    miner = PrefixSpan(minSupport=max(0.0, min_share - 1e-9), maxPatternLength=longest)
    found = miner.findFrequentSequentialPatterns(sequences)
    one_a_day = F.forall("sequence", lambda courses: F.size(courses) == 1)
    return found.where(one_a_day & (F.size("sequence") >= 2)).select(
        F.array_join(F.flatten("sequence"), " > ").alias("path"),
        F.size("sequence").alias("courses"),
        F.col("freq").alias("persons"),
        (F.col("freq") / F.lit(total)).alias("share"),
    ).where(F.col("share") >= min_share)
