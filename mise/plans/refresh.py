"""The nightly refresh: six report tables in, eight datasets and eight CSV
exports out.

A run is identified by a fingerprint of its input files, so a rerun over
unchanged input is the same run. The run first stages every dataset and
export in fresh folders, recording each finished one in the run's journal;
only when all are staged does it publish them (one atomic pointer each).
Consequences:

- A strict parsing failure stops the run before anything is published.
- A run stopped at any point and started again over the same input resumes:
  datasets recorded in the journal are reused, the rest are written again
  into new folders, and nothing is published twice or from two runs.
- Derived datasets (enrolment flow, attendance summary, student overview)
  are built from the staged datasets of the same run, read back from
  Parquet, so the raw reports are parsed once.
- Debts, receivables and attendance only gain rows when pages land. If the published
  version was made from the same tables, the new one lists its folders and adds the
  rows of the new pages.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mise import schemas
from mise.plans import datasets, summaries
from mise.session import ensure_checkpoint_dir
from mise.sources import batches, fs, landed
from mise.sources.datasets import (
    CSV_OPTIONS,
    branch_folders,
    branch_key,
    current_folder,
    folder_path,
    output_root,
    publish,
    read_dataset,
    read_version,
    stage_csv,
    stage_parquet,
)
from mise.sources.tables import Tables

# Bump when the meaning of a dataset changes, so old journals are not reused.
LOGIC_VERSION = "4"
INPUT_TABLES = [
    "branches", "payment_ledger", "payment_detail", "debt_report",
    "receivable_report", "enrolment_report", "attendance_report",
]
RESULT_SCHEMA = "dataset string, row_count bigint, column_count int"
# Datasets grouped so that each level only reads datasets of earlier levels.
DEPENDENCY_LEVELS = [
    ["cobranca", "dividas", "cobros", "det_alunos_curso", "acad_frequencia"],
    ["matr_baixas_ativos", "frequencia_sum"],
    ["resumo_alunos_turma"],
]
# Datasets with one row per row of a report whose rows are never replaced: the report's
# name in the log of landed pages, and how its rows become the dataset's.
GROWING = {
    "dividas": ("debts", datasets.debts),
    "cobros": ("receivables", datasets.receivables),
    "acad_frequencia": ("attendance", datasets.attendance),
}
# A dataset with a branch in this many folders is written anew, so that files stay large.
MOST_FOLDERS = 30
# Datasets staged at once: the widest level.
STAGING_THREADS = max(len(level) for level in DEPENDENCY_LEVELS)


class StopRequested(RuntimeError):
    """Raised by a run asked to stop after a number of staged datasets."""


class RefreshRun:
    """One refresh over one tables folder, publishing under one output root.

    with_landed=True merges the pages logged under the root into the tables.
    """

    def __init__(self, spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                 with_landed: bool = False):
        self.spark = spark
        self.root = output_root(spark, output_dir)
        self.tables = Tables(spark, tables_dir)
        self.landed: list[str] = []  # the batches of landed pages merged into the tables
        if with_landed:
            self.landed = list(batches.committed(spark, landed.log_path(self.root)))
            self.tables = landed.CurrentTables(spark, tables_dir, self.root, self.landed)
        files = self.tables.paths(*INPUT_TABLES)
        self.tables_id = fs.fingerprint(spark, files, salt=LOGIC_VERSION)
        self.run_id = fs.fingerprint(spark, files, salt=":".join([LOGIC_VERSION, *self.landed]))
        self.journal = f"{self.root}/_runs/{self.run_id}"

    # -- journal -------------------------------------------------------
    def _marker(self, name: str, export: bool = False) -> str:
        return f"{self.journal}/{name}{'.csv' if export else ''}"

    def completed(self) -> list[str]:
        """Names of the datasets (and exports, suffixed .csv) this run has staged."""
        return [n for n in fs.list_names(self.spark, self.journal) if not n.startswith(".")]

    # -- datasets ------------------------------------------------------
    def compute(self, name: str) -> DataFrame:
        t = self.tables
        if name == "cobranca":
            return datasets.payments(t.payment_ledger, t.payment_detail, t.branches)
        if name == "dividas":
            return datasets.debts(t.debt_report, t.branches)
        if name == "cobros":
            return datasets.receivables(t.receivable_report, t.branches)
        if name == "det_alunos_curso":
            return datasets.enrolments(t.enrolment_report, t.branches)
        if name == "matr_baixas_ativos":
            return datasets.enrolment_flow(self.read("det_alunos_curso"))
        if name == "acad_frequencia":
            return datasets.attendance(t.attendance_report, t.branches)
        if name == "frequencia_sum":
            return datasets.attendance_summary(self.read("acad_frequencia"))
        if name == "resumo_alunos_turma":
            return summaries.student_overview(
                self.read("det_alunos_curso"),
                self.read("frequencia_sum"),
                self.read("cobranca"),
                self.read("dividas"),
                self.read("cobros"),
            )
        raise KeyError(name)

    def _grown(self, name: str) -> tuple[DataFrame, list[str]] | None:
        """The rows that the published version of a growing dataset lacks, and its folders;
        None if it was not made from the same tables and some of the same landed pages."""
        current = current_folder(self.spark, self.root, name)
        if name not in GROWING or current is None:
            return None
        inputs = f"{self.root}/_runs/{current.rsplit('-', 1)[0]}/.inputs"
        if not fs.exists(self.spark, inputs):
            return None
        tables_id, *known = fs.read_text(self.spark, inputs).split("\n")
        parts = branch_folders(self.spark, self.root, name, current)
        if tables_id != self.tables_id or not set(known) <= set(self.landed) or parts is None:
            return None
        if any(len(folders) >= MOST_FOLDERS for folders in parts.values()):
            return None
        report, typed = GROWING[name]
        rows = landed.read_landed(self.spark, self.root, report, set(self.landed) - set(known))
        return typed(rows, self.tables.branches), [f for folders in parts.values() for f in folders]

    def staged(self, name: str) -> str:
        """Folder of this run's version of the dataset, writing it if needed."""
        marker = self._marker(name)
        if fs.exists(self.spark, marker):
            return fs.read_text(self.spark, marker).strip()
        rows, kept = self._grown(name) or (self.compute(name), [])
        folder = stage_parquet(rows, self.root, name, self.run_id, branch="Unidade", kept=kept)
        fs.write_text_new(self.spark, f"{self.journal}/.inputs", "\n".join([self.tables_id, *self.landed]))
        fs.write_text_new(self.spark, marker, folder)
        # The first recorded folder wins if two runs of the same input raced.
        return fs.read_text(self.spark, marker).strip()

    def staged_export(self, name: str) -> str:
        marker = self._marker(name, export=True)
        if fs.exists(self.spark, marker):
            return fs.read_text(self.spark, marker).strip()
        folder = stage_csv(
            self.read(name), self.root, name, self.run_id, drop=schemas.EXPORT_DROPS.get(name, ()),
            order=schemas.EXPORT_ORDER.get(name, ()),
        )
        fs.write_text_new(self.spark, marker, folder)
        return fs.read_text(self.spark, marker).strip()

    def read(self, name: str) -> DataFrame:
        """This run's version of a dataset, read back from its Parquet files."""
        return read_version(self.spark, self.root, name, self.staged(name))

    def read_export(self, name: str) -> DataFrame:
        path = folder_path(self.root, name, self.staged_export(name), export=True)
        return self.spark.read.options(**CSV_OPTIONS).option("multiLine", "true").csv(path)

    # -- the run -------------------------------------------------------
    def run(self, names: Iterable[str] = tuple(schemas.DATASETS), stop_after: int | None = None,
            parallelism: int = STAGING_THREADS) -> DataFrame:
        """Stage every dataset and export, then publish them all.

        Datasets that do not depend on each other are staged concurrently
        (Spark runs jobs submitted from several driver threads side by side),
        level by level: the five report datasets, then the flow and the
        attendance summary, then the overview.

        stop_after=n stops the run after n datasets are staged (before
        publishing), the way an interrupted run would; it stages in order.
        """
        names = list(names)
        if stop_after is not None:
            for i, name in enumerate(names):
                if i >= stop_after:
                    raise StopRequested(f"stopped after {stop_after} datasets")
                self.staged(name)
                self.staged_export(name)
        else:
            self._stage_levels(names, parallelism)
        for name in names:
            publish(self.spark, self.root, name, self.staged(name))
            publish(self.spark, self.root, name, self.staged_export(name), export=True)
        fs.write_text_new(self.spark, f"{self.journal}/.published", ",".join(names))
        return self.result(names)

    def _stage_levels(self, names: list[str], parallelism: int) -> None:
        def stage(name: str) -> None:
            self.staged(name)
            self.staged_export(name)

        with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
            for level in DEPENDENCY_LEVELS:
                todo = [n for n in level if n in names]
                for future in [pool.submit(stage, n) for n in todo]:
                    future.result()

    def result(self, names: Sequence[str]) -> DataFrame:
        rows = [
            (name, self.read(name).count(), len(schemas.DATASETS[name])) for name in names
        ]
        return self.spark.createDataFrame(rows, RESULT_SCHEMA)


def publish_one(spark: SparkSession, tables_dir: str, name: str, output_dir: str | None = None) -> DataFrame:
    """Publish one dataset (and its export) and return the published rows.

    Datasets it derives from are staged in the same run's journal and are
    shared with a full refresh over the same input.
    """
    run = RefreshRun(spark, tables_dir, output_dir)
    folder = run.staged(name)
    export = run.staged_export(name)
    publish(spark, run.root, name, folder)
    publish(spark, run.root, name, export, export=True)
    return read_version(spark, run.root, name, folder)


def refresh_reports(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """The whole nightly batch; one row per published dataset with its row
    and column counts."""
    return RefreshRun(spark, tables_dir, output_dir).run()


def refresh_landed_reports(
    spark: SparkSession, tables_dir: str, landed_pages: DataFrame, output_dir: str | None = None
) -> DataFrame:
    """The nightly batch with newly landed pages carried into all datasets.

    The pages not known yet are added to the log of landed pages under the
    output root (invalid ones to its quarantine), and all eight datasets and
    exports are published from the report tables with the whole log merged in.
    A run without new pages changes nothing. Returns the student overview.
    """
    root = output_root(spark, output_dir)
    landed.append(landed.checked_once(landed_pages), root)
    RefreshRun(spark, tables_dir, root, with_landed=True).run()
    return read_dataset(spark, root, "resumo_alunos_turma")


def resume_refresh(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the nightly batch, continuing a stopped run over the same input.

    Datasets the stopped run finished are taken from its journal; the rest
    are written; then all eight are published. The result equals that of one
    uninterrupted refresh_reports run.
    """
    return RefreshRun(spark, tables_dir, output_dir).run()


def export_dashboard_csv(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Publish the eight CSV exports; one row per export with its header
    width and number of data lines."""
    run = RefreshRun(spark, tables_dir, output_dir)
    run.run()
    rows = []
    for name in schemas.DATASETS:
        exported = run.read_export(name)
        rows.append((name, len(exported.columns), exported.count()))
    return spark.createDataFrame(rows, "dataset string, columns int, rows bigint")


def build_payments(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Publish cobranca: the ledger reconciled with its payment detail lines."""
    return publish_one(spark, tables_dir, "cobranca", output_dir)


def build_debts(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Publish dividas: overdue charges without interest lines."""
    return publish_one(spark, tables_dir, "dividas", output_dir)


def build_receivables(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Publish cobros: expected charges without interest lines."""
    return publish_one(spark, tables_dir, "cobros", output_dir)


def build_enrolments(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Publish det_alunos_curso: the typed enrolment report."""
    return publish_one(spark, tables_dir, "det_alunos_curso", output_dir)


def build_enrolment_flow(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Publish matr_baixas_ativos: daily enrolments, withdrawals and net change."""
    return publish_one(spark, tables_dir, "matr_baixas_ativos", output_dir)


def build_attendance(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Publish acad_frequencia: the typed attendance report with lesson shift."""
    return publish_one(spark, tables_dir, "acad_frequencia", output_dir)


def build_attendance_summary(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Publish frequencia_sum: kitchen attendance per student and class."""
    return publish_one(spark, tables_dir, "frequencia_sum", output_dir)


def build_student_overview(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Publish resumo_alunos_turma, built from datasets of the same run."""
    return publish_one(spark, tables_dir, "resumo_alunos_turma", output_dir)


def refresh_branch_subset(
    spark: SparkSession,
    tables_dir: str,
    branch_codes: Sequence[int] | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Refresh the eight datasets for some branches only.

    Report tables are read for the chosen branches alone (the branch filter
    reaches the Parquet scan), and only these branches' rows are written: the
    new version of a dataset takes the other branches' folders as the version
    before left them. Only the CSV exports, one listing of all branches each,
    are written in full. Table-wide anchors (latest lesson, latest overdue
    date) are still computed over all branches, so the refreshed rows equal
    those of a full refresh. By default the chosen branches are those with
    landed pages. Everything is staged before anything is published, as in a
    full refresh. While a dataset has no version written by branch, all branches
    are refreshed. Returns one row per dataset with its row and column counts.
    """
    root = output_root(spark, output_dir)
    published = {name: current_folder(spark, root, name) for name in schemas.DATASETS}
    before = {name: f and branch_folders(spark, root, name, f) for name, f in published.items()}
    if None in before.values():
        return refresh_reports(spark, tables_dir, output_dir)
    t = Tables(spark, tables_dir)
    if branch_codes is None:
        chosen = t.landed_pages.select("branch_code").distinct()
    else:
        chosen = spark.createDataFrame([(c,) for c in set(branch_codes)], "branch_code bigint")
    ensure_checkpoint_dir(spark)
    chosen = chosen.where("branch_code IS NOT NULL").checkpoint()
    labels = t.branches.join(chosen, "branch_code", "left_semi").select(F.col("branch_label").alias("Unidade"))
    which = chosen.agg(F.count("*"), F.bit_xor(F.xxhash64("branch_code"))).first()
    version = fs.fingerprint(
        spark, t.paths(*INPUT_TABLES), salt=f"{LOGIC_VERSION}:subset:{which[0]}:{which[1]}"
    )

    def only(df: DataFrame) -> DataFrame:
        return df.join(chosen, "branch_code", "left_semi")

    anchor = datasets.latest_lesson(datasets.attendance(t.attendance_report, t.branches))
    cutoff = summaries.latest_due(datasets.debts(t.debt_report, t.branches))
    staged: dict[str, str] = {}

    # one short text per branch folder
    replaced = {r[0] for r in labels.select(branch_key(F.col("Unidade"))).collect()}

    def stage(name: str, fresh: DataFrame) -> None:
        kept = [f for key, folders in before[name].items() if key not in replaced for f in folders]
        rows = fresh.select(*schemas.DATASETS[name])
        staged[name] = stage_parquet(rows, root, name, version, branch="Unidade", kept=kept)

    def fresh_rows(name: str) -> DataFrame:
        return read_version(spark, root, name, staged[name]).join(labels, "Unidade", "left_semi")

    exports: dict[str, str] = {}
    builders = {
        "cobranca": lambda: datasets.payments(only(t.payment_ledger), only(t.payment_detail), t.branches),
        "dividas": lambda: datasets.debts(only(t.debt_report), t.branches),
        "cobros": lambda: datasets.receivables(only(t.receivable_report), t.branches),
        "det_alunos_curso": lambda: datasets.enrolments(only(t.enrolment_report), t.branches),
        "acad_frequencia": lambda: datasets.attendance(only(t.attendance_report), t.branches),
        "matr_baixas_ativos": lambda: datasets.enrolment_flow(fresh_rows("det_alunos_curso")),
        "frequencia_sum": lambda: datasets.attendance_summary(fresh_rows("acad_frequencia"), anchor),
        "resumo_alunos_turma": lambda: summaries.student_overview(
            fresh_rows("det_alunos_curso"), fresh_rows("frequencia_sum"), fresh_rows("cobranca"),
            fresh_rows("dividas"), fresh_rows("cobros"), cutoff,
        ),
    }

    def stage_with_export(name: str) -> None:
        stage(name, builders[name]())
        exports[name] = stage_csv(
            read_version(spark, root, name, staged[name]), root, name, version,
            drop=schemas.EXPORT_DROPS.get(name, ()), order=schemas.EXPORT_ORDER.get(name, ()),
        )

    with ThreadPoolExecutor(max_workers=STAGING_THREADS) as pool:
        for level in DEPENDENCY_LEVELS:
            for future in [pool.submit(stage_with_export, n) for n in level]:
                future.result()
    for name in schemas.DATASETS:
        publish(spark, root, name, staged[name])
        publish(spark, root, name, exports[name], export=True)
    rows = [
        (name, read_version(spark, root, name, staged[name]).count(), len(schemas.DATASETS[name]))
        for name in schemas.DATASETS
    ]
    return spark.createDataFrame(rows, RESULT_SCHEMA)
