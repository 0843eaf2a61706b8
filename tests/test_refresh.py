"""The refresh job: publishing, resuming after a stop, exports, failures."""

import tempfile

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from mise import schemas
from mise.plans import refresh
from mise.sources.datasets import current_folder, read_dataset, read_export
from tests import golden
from tests.compare import rows_of_spark


@pytest.fixture(scope="module")
def tables(spark):
    return golden.write_tables(spark, tempfile.mkdtemp(prefix="mise-golden-") + "/t")


def published(spark, root):
    return {name: rows_of_spark(read_dataset(spark, root, name)) for name in schemas.DATASETS}


def test_refresh_publishes_eight_datasets(spark, tables, out_dir):
    result = {r["dataset"]: (r["row_count"], r["column_count"])
              for r in refresh.refresh_reports(spark, tables, out_dir).collect()}
    assert list(result) == list(schemas.DATASETS)
    assert [c for _, c in result.values()] == [22, 14, 13, 11, 6, 15, 11, 24]
    assert result["cobranca"][0] == 6 and result["resumo_alunos_turma"][0] == 8
    for name, cols in schemas.DATASETS.items():
        assert read_dataset(spark, out_dir, name).columns == cols
        exported = read_export(spark, out_dir, name)
        assert exported.columns == [c for c in cols if c not in schemas.EXPORT_DROPS.get(name, [])]
        assert exported.count() == result[name][0]


def test_rerun_publishes_identical_datasets(spark, tables, out_dir):
    refresh.refresh_reports(spark, tables, out_dir)
    first = published(spark, out_dir)
    refresh.refresh_reports(spark, tables, out_dir)
    assert published(spark, out_dir) == first


def test_stopped_run_resumes_to_the_same_result(spark, tables, out_dir):
    uninterrupted_root = tempfile.mkdtemp(prefix="mise-test-whole-")
    refresh.refresh_reports(spark, tables, uninterrupted_root)
    run = refresh.RefreshRun(spark, tables, out_dir)
    with pytest.raises(refresh.StopRequested):
        run.run(stop_after=3)
    # Nothing is published before every dataset is staged.
    assert all(current_folder(spark, out_dir, n) is None for n in schemas.DATASETS)
    assert set(run.completed()) >= {"cobranca", "dividas", "cobros"}
    staged_before = run.staged("cobranca")
    refresh.resume_refresh(spark, tables, out_dir)
    assert run.staged("cobranca") == staged_before
    assert published(spark, out_dir) == published(spark, uninterrupted_root)


def test_strict_failure_publishes_nothing(spark, out_dir):
    folder = tempfile.mkdtemp(prefix="mise-bad-") + "/t"
    golden.write_tables(spark, folder)
    bad = golden.attendance(spark).withColumn("HorarioAula", F.lit("8:00"))
    bad.write.mode("overwrite").parquet(f"{folder}/attendance_report.parquet")
    with pytest.raises(PySparkException):
        refresh.refresh_reports(spark, folder, out_dir)
    assert all(current_folder(spark, out_dir, n) is None for n in schemas.DATASETS)


def test_csv_export_quotes_and_round_trips(spark, out_dir):
    folder = tempfile.mkdtemp(prefix="mise-quotes-") + "/t"
    golden.write_tables(spark, folder)
    # Made-up names with a comma, a quote and a line break.
    enr = golden.enrolments(spark).withColumn(
        "Nome", F.when(F.col("src_pos") == 0, F.lit('Ana, "A"\nSilva')).otherwise(F.col("Nome"))
    )
    enr.write.mode("overwrite").parquet(f"{folder}/enrolment_report.parquet")
    refresh.refresh_reports(spark, folder, out_dir)
    run = refresh.RefreshRun(spark, folder, out_dir)
    names = {r["Nome"] for r in run.read_export("det_alunos_curso").collect()}
    assert 'Ana, "A"\nSilva' in names


def test_branch_subset_refresh_keeps_other_branches(spark, tables, out_dir):
    from mise.sources.datasets import read_dataset as read

    refresh.refresh_reports(spark, tables, out_dir)
    full = published(spark, out_dir)
    # Changing branch S's input and refreshing only N must leave S's rows as published.
    folder = tempfile.mkdtemp(prefix="mise-subset-") + "/t"
    golden.write_tables(spark, folder)
    changed = golden.debts(spark).withColumn("ValorDivida", F.lit("1.00"))
    changed.write.mode("overwrite").parquet(f"{folder}/debt_report.parquet")
    refresh.refresh_branch_subset(spark, folder, [1], out_dir)
    after = published(spark, out_dir)
    for name in schemas.DATASETS:
        s_before = {k: v for k, v in full[name].items() if "S" in k}
        s_after = {k: v for k, v in after[name].items() if "S" in k}
        assert s_before == s_after, name
    n_debts = [r for r in read(spark, out_dir, "dividas").collect() if r["Unidade"] == "N"]
    assert {r["ValorDivida"] for r in n_debts} == {"1.00"}


def test_branch_subset_equals_full_refresh_rows(spark, tables, out_dir):
    full_root = tempfile.mkdtemp(prefix="mise-full-")
    refresh.refresh_reports(spark, tables, full_root)
    refresh.refresh_branch_subset(spark, tables, [1], out_dir)
    refresh.refresh_branch_subset(spark, tables, [2], out_dir)
    assert published(spark, out_dir) == published(spark, full_root)


def test_branch_subset_writes_only_the_chosen_branch(spark, tables, out_dir):
    refresh.refresh_reports(spark, tables, out_dir)
    refresh.refresh_branch_subset(spark, tables, [1], out_dir)
    for name in schemas.DATASETS:
        written = spark.read.parquet(f"{out_dir}/{name}/{current_folder(spark, out_dir, name)}")
        assert {r["Unidade"] for r in written.select("Unidade").distinct().collect()} == {"N"}, name


def test_summary_exports_are_in_key_order(spark, tables, out_dir):
    refresh.refresh_reports(spark, tables, out_dir)
    run = refresh.RefreshRun(spark, tables, out_dir)
    rows = run.read_export("frequencia_sum").collect()
    keys = [(r["Unidade"], r["CodigoAluno"], r["NomeTurma"]) for r in rows]
    assert keys == sorted(keys)


def test_newest_publication_wins(spark, out_dir):
    from mise.sources import fs
    from mise.sources.datasets import publish

    # A pointer with a shorter sequence number, as older writers made.
    fs.write_text_new(spark, f"{out_dir}/x/_published/1700000000000-old", "old")
    publish(spark, out_dir, "x", "new")
    assert current_folder(spark, out_dir, "x") == "new"
