"""Reports that join several sources, against plain SQL and their own laws."""

import pytest
from pyspark.sql import functions as F

from mise.plans import enrolment, finance, identity, reports
from tests.compare import duck
from tests.conftest import data_dir

SCALES = ["sf0.01", "odd"]
LINES = "SELECT DISTINCT * EXCLUDE (src_file, src_pos, landed_at) FROM payment_detail"
FIRST = """SELECT branch_code, CodigoCobranca, Valor, Estado FROM payment_ledger WHERE CodigoCobranca IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY branch_code, CodigoCobranca ORDER BY src_file, src_pos) = 1"""


@pytest.mark.parametrize("scale", SCALES)
def test_payments_of_all_students(spark, scale):
    got = finance.payments_for_student(spark, data_dir(scale))
    rows = {(r.Unidade, r.CodigoAluno, r.CodigoCobranca): (r.lines, r.lines_amount, r.in_ledger, r.Valor, r.charges) for r in got.collect()}
    want = duck(data_dir(scale)).sql(f"""
        SELECT branch_label, CodigoAluno, d.CodigoCobranca, count(*), coalesce(sum(CAST(d.Valor AS DECIMAL(18,2))), 0),
               any_value(l.branch_code) IS NOT NULL, any_value(CAST(l.Valor AS DECIMAL(18,2))),
               coalesce(list_sort(list(DISTINCT Conceito) FILTER (Conceito IS NOT NULL)), [])
        FROM ({LINES}) d LEFT JOIN branches b USING (branch_code)
        LEFT JOIN ({FIRST}) l ON l.branch_code = d.branch_code AND l.CodigoCobranca = d.CodigoCobranca
        GROUP BY 1, 2, 3""").fetchall()
    assert rows == {r[:3]: r[3:] for r in want} and rows
    one = next(k for k in rows if None not in k)
    assert finance.payments_for_student(spark, data_dir(scale), *one[:2]).count() == sum(k[:2] == one[:2] for k in rows)


@pytest.mark.parametrize("scale", SCALES)
def test_amount_mismatches(spark, scale):
    got = finance.payment_amount_mismatches(spark, data_dir(scale)).select("Unidade", "CodigoCobranca", "difference").collect()
    want = duck(data_dir(scale)).sql(f"""
        WITH s AS (SELECT branch_code, CodigoCobranca, coalesce(sum(CAST(Valor AS DECIMAL(18,2))), 0) AS total FROM ({LINES}) GROUP BY 1, 2)
        SELECT branch_label, CodigoCobranca, CAST(Valor AS DECIMAL(18,2)) - total
        FROM ({FIRST}) JOIN s USING (branch_code, CodigoCobranca) LEFT JOIN branches USING (branch_code)
        WHERE Valor IS NULL OR CAST(Valor AS DECIMAL(18,2)) <> total""").fetchall()
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str) and got


@pytest.mark.parametrize("scale", SCALES)
def test_persons_keep_every_summary_total(spark, scale):
    d = data_dir(scale)
    got = identity.person_overview(spark, d)
    sums = got.agg(F.sum("paid"), F.sum("overdue"), F.sum("upcoming"), F.sum("contracts"), F.sum("students")).first()
    want = [
        f(spark, d).agg(F.sum(c)).first()[0]
        for f, c in [
            (reports.summary_paid, "Valor_Pago"), (reports.summary_overdue, "Valor_Vencido"),
            (reports.summary_upcoming, "Valor_a_Pagar"), (reports.summary_active_contracts, "Contratos_ativos"),
        ]
    ]
    students = reports.student_overview(spark, d).select("Unidade", "CodigoAluno").distinct().count()
    assert list(sums) == [*want, students]
    assert got.count() == got.select("person_key").distinct().count()


@pytest.mark.parametrize("scale", SCALES)
def test_retention_counts_each_month(spark, scale):
    rows = enrolment.enrolment_retention_cohorts(spark, data_dir(scale)).collect()
    everyone = reports.load_enrolments(spark, data_dir(scale)).where("DataMatricula IS NOT NULL")
    first = {}
    for r in rows:
        first.setdefault((r.Unidade, r.cohort_month), {})[r.month_no] = r
    for months in first.values():
        kept = [months[m].retained for m in range(len(months))]
        assert kept == sorted(kept, reverse=True) and 0 <= kept[-1] <= months[0].enrolled
    assert sum(m[0].enrolled for m in first.values()) <= everyone.count()
    ends = {(r.cohort_month.year * 12 + r.cohort_month.month + len(first[r.Unidade, r.cohort_month])) for r in rows}
    assert len(ends) == 1
