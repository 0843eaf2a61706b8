"""CSV exports give back the text they were written from; counts per status."""

from pyspark.sql import functions as F

from mise.plans import attendance
from mise.sources import datasets
from tests.conftest import data_dir


def test_export_keeps_blanks_quotes_and_line_breaks(spark, out_dir):
    names = ["Ana ", " Ana", " ", "", None, 'a "b", c', "two\nlines", "back\\slash", '"', "ção"]
    df = spark.createDataFrame([(str(i), n) for i, n in enumerate(names)], "id string, name string")
    folder = datasets.stage_csv(df, out_dir, "names", "v1")
    datasets.publish(spark, out_dir, "names", folder, export=True)
    got = {r.id: r.name for r in datasets.read_export(spark, out_dir, "names").collect()}
    assert [got[str(i)] for i in range(len(names))] == names


def test_exports_are_compressed(spark, out_dir):
    df = spark.range(0, 20000, 1, 1).select("id", F.lit("Cozinha Pedagógica, 14:00 às 17:30").alias("lesson"))
    folder = datasets.folder_path(out_dir, "lessons", datasets.stage_csv(df, out_dir, "lessons", "v1"), export=True)
    size = sum(r.length for r in spark.read.format("binaryFile").load(folder).select("length").collect())
    assert size < 20000 * len("Cozinha")
    assert spark.read.options(**datasets.CSV_OPTIONS).csv(folder).count() == 20000


def test_every_attendance_status_is_counted(spark):
    d = data_dir("odd")
    pivot = attendance.attendance_status_pivot(spark, d).select(
        F.sum("Presente"), F.sum("Ausente"), F.sum("Justificado"), F.sum("sem_status"),
        F.sum(F.aggregate(F.map_values("outros"), F.lit(0).cast("bigint"), lambda a, n: a + n)),
    ).first()
    branches = spark.read.parquet(f"{d}/branches.parquet").where("branch_label IS NOT NULL").select("branch_code").distinct()
    rows = spark.read.parquet(f"{d}/attendance_report.parquet").where("CodigoAluno IS NOT NULL AND NomeTurma IS NOT NULL")
    counts = {r.Presente: r["count"] for r in rows.join(branches, "branch_code", "left_semi").groupBy("Presente").count().collect()}
    known = [counts.pop(s, 0) for s in ("Presente", "Ausente", "Justificado", None)]
    assert list(pivot) == [*known, sum(counts.values())]
