"""The refresh of touched students leaves what a full refresh leaves."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from mise.plans import datasets, summaries, touched
from mise.schemas import OVERVIEW_COLUMNS
from mise.sources import landed
from mise.sources.datasets import read_dataset
from tests.compare import rows_of_spark
from tests.conftest import data_dir

SHOWN = [c for c in OVERVIEW_COLUMNS if c != "UltimaFreqLancada"]


def recomputed(spark, tables_dir, root):
    """The whole overview from the report tables with every logged page merged in."""
    t = landed.CurrentTables(spark, tables_dir, root)
    return summaries.student_overview(
        datasets.enrolments(t.enrolment_report, t.branches),
        datasets.attendance_summary(datasets.attendance(t.attendance_report, t.branches)),
        datasets.payments(t.payment_ledger, t.payment_detail, t.branches),
        datasets.debts(t.debt_report, t.branches),
        datasets.receivables(t.receivable_report, t.branches),
    )


def by_student(overview):
    students = defaultdict(Counter)
    for row in overview.collect():
        students[row.Unidade, row.CodigoAluno][tuple(row[c] for c in SHOWN)] += 1
    return students


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_equals_a_full_refresh(spark, out_dir, scale):
    pages = spark.read.parquet(f"{data_dir(scale)}/landed_pages.parquet")
    middle = pages.agg(F.expr("percentile_approx(unix_micros(cast(landed_at AS timestamp)), 0.9)")).first()[0]
    early = F.unix_micros(F.col("landed_at").cast("timestamp")) <= middle
    first = touched.refresh_touched_students(spark, data_dir(scale), pages.where(early), out_dir)
    between = read_dataset(spark, out_dir, touched.OVERVIEW)
    assert first.count() and between.count()
    changes = touched.refresh_touched_students(spark, data_dir(scale), pages, out_dir).collect()
    published = read_dataset(spark, out_dir, touched.OVERVIEW)
    assert rows_of_spark(published) == rows_of_spark(recomputed(spark, data_dir(scale), out_dir))

    old, new = by_student(between), by_student(published)
    differ = {s for s in old.keys() | new.keys() if old.get(s) != new.get(s)}
    assert {(c.Unidade, c.CodigoAluno) for c in changes} == differ and len(changes) == len(differ)
    amount = SHOWN.index("Valor_Pago")
    for c in changes:
        student = c.Unidade, c.CodigoAluno
        assert c.change == ("new" if student not in old else "gone" if student not in new else "changed")
        assert c.paid_before == next(iter(old.get(student, [(None,) * 99])))[amount]
        assert c.paid_after == next(iter(new.get(student, [(None,) * 99])))[amount]
    again = touched.refresh_touched_students(spark, data_dir(scale), pages, out_dir)
    assert again.count() == 0


def test_a_stopped_run_is_made_up_for(spark, out_dir, monkeypatch):
    pages = spark.read.parquet(f"{data_dir('sf0.001')}/landed_pages.parquet")

    def stop(*_, **__):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(touched, "stage_parquet", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            touched.refresh_touched_students(spark, data_dir("sf0.001"), pages, out_dir)
    assert touched.refresh_touched_students(spark, data_dir("sf0.001"), pages, out_dir).count()
    whole = recomputed(spark, data_dir("sf0.001"), out_dir)
    assert rows_of_spark(read_dataset(spark, out_dir, touched.OVERVIEW)) == rows_of_spark(whole)
