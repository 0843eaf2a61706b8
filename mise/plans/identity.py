"""Linking student codes that belong to one person.

Students (branch label, student code) are nodes; every normalised document
number and e-mail on their rows is a key. Students sharing a key belong to one
person, through any chain of such links. Each student is linked to the least
student of each of its keys, so a key shared by a huge number of students adds
one link per student and no pairs are formed; the persons are the connected
components of these links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mise.operators import attach_branch_label
from mise.operators.components import connected_components
from mise.plans import reports, summaries
from mise.schemas import MONEY
from mise.session import ensure_checkpoint_dir
from mise.sources.tables import Tables


def student_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(node, key) pairs: node is 'Unidade|CodigoAluno', key a document
    ('doc:' + 11 digits) or an e-mail ('mail:' + trimmed lower-case text)."""
    t = Tables(spark, tables_dir)
    sources = [
        t.payment_detail.select("branch_code", "CodigoAluno", "Documento", "Email"),
        t.debt_report.select("branch_code", "CodigoAluno", F.lit(None).cast("string").alias("Documento"), "Email"),
        t.attendance_report.select("branch_code", "CodigoAluno", "Documento", F.lit(None).cast("string").alias("Email")),
    ]
    rows = sources[0].unionByName(sources[1]).unionByName(sources[2])
    rows = attach_branch_label(rows, t.branches).where(
        F.col("Unidade").isNotNull() & F.col("CodigoAluno").isNotNull()
    )
    node = F.concat(F.col("Unidade"), F.lit("|"), F.col("CodigoAluno"))
    digits = F.regexp_replace("Documento", "[^0-9]", "")
    email = F.lower(F.trim("Email"))
    keys = F.array(
        F.when(F.length(digits) == 11, F.concat(F.lit("doc:"), digits)),
        F.when(email != "", F.concat(F.lit("mail:"), email)),
    )
    return rows.select(
        node.alias("node"), "Unidade", "CodigoAluno", F.explode(keys).alias("key")
    ).where(F.col("key").isNotNull()).distinct()


def linked_students(keys: DataFrame) -> DataFrame:
    """(node, component) of student keys (node, key)."""
    least = keys.groupBy("key").agg(F.min("node").alias("b"))
    return connected_components(keys.join(least, "key").select(F.col("node").alias("a"), "b"))


def student_identity_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Students grouped across branches by shared document or e-mail; one row
    per student in a group of two or more, keyed by the group's smallest
    'Unidade|CodigoAluno'."""
    ensure_checkpoint_dir(spark)
    # Computed once: used for the links and for the node list.
    keys = student_keys(spark, tables_dir).checkpoint()
    persons = linked_students(keys)
    nodes = keys.select("node", "Unidade", "CodigoAluno").distinct()
    sizes = persons.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return nodes.join(persons, "node").join(sizes, "component").where(
        F.col("component_size") >= 2
    ).select("Unidade", "CodigoAluno", F.col("component").alias("person_key"), "component_size")


def person_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per person, over all branches and student codes: names, contracts, last
    kitchen presence, and money paid, overdue and upcoming, each counted once.

    Students whose branch or code is missing cannot be told apart and share a row
    without a key, so that the money still adds up.
    """
    r = reports.Reports(spark, tables_dir)
    student = ["Unidade", "CodigoAluno"]
    overview = summaries.student_overview(
        r.enrolments, r.attendance_summary, r.payments, r.debts, r.receivables
    )
    parts = [
        overview.select(*student).distinct().withColumn("student", F.struct(*student)),
        r.enrolments.select(*student, "Nome").distinct(),
        summaries.active_contracts(r.enrolments).select(*student, "Contratos_ativos"),
        summaries.paid(r.payments).select(*student, "Valor_Pago", "Data_Ultimo_Pago"),
        summaries.overdue(r.debts).select(*student, "Valor_Vencido"),
        summaries.upcoming(r.receivables, r.debts).select(*student, "Valor_a_Pagar"),
        summaries.last_presence(r.attendance).select(*student, "UltimaPresenca"),
    ]
    stacked = parts[0]
    for part in parts[1:]:
        stacked = stacked.unionByName(part, allowMissingColumns=True)
    links = student_identity_links(spark, tables_dir).select(*student, F.col("person_key").alias("_linked"))
    key = F.coalesce("_linked", F.concat("Unidade", F.lit("|"), "CodigoAluno"))

    def total(name: str, kind: str):
        return F.coalesce(F.sum(name), F.lit(0)).cast(kind)

    persons = stacked.join(links, student, "left").groupBy(key.alias("person_key")).agg(
        F.count("student").alias("students"),
        F.count_distinct("student.Unidade").alias("branches"),
        F.array_sort(F.collect_set("Nome")).alias("names"),
        total("Contratos_ativos", "bigint").alias("contracts"),
        total("Valor_Pago", MONEY).alias("paid"),
        total("Valor_Vencido", MONEY).alias("overdue"),
        total("Valor_a_Pagar", MONEY).alias("upcoming"),
        F.max("Data_Ultimo_Pago").alias("last_payment"),
        F.max("UltimaPresenca").alias("last_presence"),
    )
    return persons.where("students > 0")
