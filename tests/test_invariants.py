"""Properties every plan keeps, whatever the data."""

import io
from contextlib import redirect_stdout

import pytest
from pyspark.sql import functions as F

from mise.plans import attendance, datasets, enrolment, finance, quality, reports, settlement, summaries
from mise.plans.reports import Reports
from tests.compare import rows_of_spark
from tests.conftest import data_dir

PLANS = [
    reports.summary_paid, reports.summary_overdue, reports.summary_upcoming,
    reports.summary_active_contracts, reports.summary_last_presence,
    reports.summary_attendance_totals, reports.summary_attendance_30d, reports.student_overview,
    finance.monthly_revenue_by_branch, finance.payment_method_mix, finance.debtor_contact_list,
    finance.revenue_rollup, enrolment.active_headcount_by_day, enrolment.class_roster_status,
    attendance.lesson_roll_call, attendance.absence_streaks, attendance.students_at_risk,
    quality.profile_report_quality, quality.duplicate_report_rows,
]


def plan_text(df):
    out = io.StringIO()
    with redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("query", PLANS, ids=lambda q: q.__name__)
def test_no_python_and_no_pairwise_joins_in_plans(spark, query):
    text = plan_text(query(spark, data_dir("sf0.001")))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas",
                   "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert marker not in text


def test_payments_keep_every_ledger_row(spark):
    r = Reports(spark, data_dir("sf0.01"))
    assert r.payments.count() == r.tables.payment_ledger.count()


def test_recent_counts_never_exceed_totals(spark):
    freq = Reports(spark, data_dir("sf0.01")).attendance_summary
    bad = freq.where(
        (F.col("Ausente_30") > F.col("Ausente")) | (F.col("Jutif_30") > F.col("Justificado"))
        | (F.col("Presente_30") > F.col("Presente"))
    )
    assert bad.count() == 0


def test_results_do_not_depend_on_partitioning(spark):
    r = Reports(spark, data_dir("sf0.01"))
    t = r.tables
    shuffled = {
        name: getattr(t, name).repartition(7, F.rand(seed=3))
        for name in ["payment_ledger", "payment_detail", "debt_report", "receivable_report",
                     "enrolment_report", "attendance_report"]
    }
    b = t.branches
    enr = datasets.enrolments(shuffled["enrolment_report"], b)
    att = datasets.attendance(shuffled["attendance_report"], b)
    pay = datasets.payments(shuffled["payment_ledger"], shuffled["payment_detail"], b)
    debts = datasets.debts(shuffled["debt_report"], b)
    rec = datasets.receivables(shuffled["receivable_report"], b)
    overview = summaries.student_overview(enr, datasets.attendance_summary(att), pay, debts, rec)
    unshuffled = summaries.student_overview(r.enrolments, r.attendance_summary, r.payments, r.debts, r.receivables)
    assert rows_of_spark(overview) == rows_of_spark(unshuffled)
    assert rows_of_spark(pay) == rows_of_spark(r.payments)


def test_branch_partitioned_tables_give_the_same_results(spark):
    import tempfile

    src = data_dir("sf0.001")
    folder = tempfile.mkdtemp(prefix="mise-partitioned-")
    for table in ["branches", "payment_ledger", "payment_detail", "debt_report", "receivable_report",
                  "enrolment_report", "attendance_report"]:
        df = spark.read.parquet(f"{src}/{table}.parquet")
        writer = df.write if table == "branches" else df.write.partitionBy("branch_code")
        writer.parquet(f"{folder}/{table}.parquet")
    flat = reports.student_overview(spark, src)
    partitioned = reports.student_overview(spark, folder)
    assert rows_of_spark(partitioned, flat.columns) == rows_of_spark(flat)
    plan = plan_text(Reports(spark, folder).tables.debt_report.where(F.col("branch_code") == 1054))
    assert "PartitionFilters: [isnotnull(branch_code" in plan


def test_lessons_are_spread_over_all_partitions(spark):
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert settlement.lesson_payment_standing(spark, data_dir("sf0.001")).rdd.getNumPartitions() == partitions
