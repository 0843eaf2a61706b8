"""Nightly refresh of the student overview for the students whom new pages affect.

New pages name students directly, through the payments and enrolments they change, and
by moving the latest lesson or the latest due date, which shifts everyone's recent and
upcoming windows. Only those students are computed again; the rows of all others are
copied from the published overview. What is read in full are single columns of the
report tables, filtered by small sets of keys where they are scanned; only rows of the
chosen students are shuffled.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mise import schemas
from mise.operators import attach_branch_label, broadcast_if_small, first_in_source_order
from mise.plans import datasets, summaries
from mise.plans.refresh import RefreshRun
from mise.session import ensure_checkpoint_dir
from mise.sources import batches, fs, landed
from mise.sources.datasets import current_folder, output_root, publish, read_version, stage_csv, stage_parquet
from mise.sources.tables import Tables

OVERVIEW = "resumo_alunos_turma"
STUDENT = summaries.STUDENT
PAYMENT = ["branch_code", "CodigoCobranca"]
# Amounts whose change is reported, by their name in the report.
AMOUNTS = {"paid": "Valor_Pago", "overdue": "Valor_Vencido", "upcoming": "Valor_a_Pagar"}


def _matching(df: DataFrame, keys: DataFrame, how: str = "left_semi") -> DataFrame:
    """Rows of df whose values are among keys (or not, with left_anti); null is a value."""
    same = reduce(lambda a, b: a & b, [df[c].eqNullSafe(keys[c]) for c in keys.columns])
    return df.join(keys, same, how)


def _few(keys: DataFrame) -> DataFrame:
    """Distinct keys, computed once and broadcast if a count shows that they are few."""
    return broadcast_if_small(keys.distinct().checkpoint())


class Dates:
    """The latest lesson and the latest due date of some report tables."""

    def __init__(self, t: Tables):
        lessons = datasets.attendance(t.attendance_report, t.branches)
        self.lesson = lessons.agg(F.max("DataAula")).first()[0]
        self.due = datasets.debts(t.debt_report, t.branches).agg(F.max("DataVencimento")).first()[0]

    def recent(self, day: Column) -> Column:
        return F.coalesce(day >= F.date_sub(F.lit(self.lesson).cast("date"), datasets.RECENT_DAYS), F.lit(False))

    def upcoming(self, day: Column) -> Column:
        return F.coalesce(day > F.lit(self.due).cast("date"), F.lit(False))


def touched_students(before: Tables, after: Tables, new: dict[str, DataFrame], was: Dates, now: Dates) -> DataFrame:
    """(Unidade, CodigoAluno) of every student whose overview may differ between two
    states of the report tables; `new` holds the rows added between them, by report."""
    branches = after.branches
    payments = _few(new["ledger"].select(*PAYMENT).unionByName(new["detail"].select(*PAYMENT)))
    enrolments = _few(new["enrolments"].select("branch_code", "Matricula"))
    by_branch = [
        # whoever the changed payments are credited to, then and now
        *[first_in_source_order(_matching(t.payment_detail, payments), PAYMENT, ["CodigoAluno"]) for t in (before, after)],
        _matching(before.enrolment_report, enrolments),
        new["enrolments"],
    ]
    attendance = datasets.kitchen_rows(datasets.attendance(before.attendance_report, branches))
    receivables = datasets.receivables(before.receivable_report, branches)
    day, due = F.col("DataAula"), F.col("DataVencimento")
    students = [
        *[attach_branch_label(rows.select("branch_code", "CodigoAluno"), branches) for rows in by_branch],
        datasets.debts(new["debts"], branches),
        datasets.receivables(new["receivables"], branches),
        datasets.kitchen_rows(datasets.attendance(new["attendance"], branches)),
        attendance.where(was.recent(day) != now.recent(day)),
        receivables.where(was.upcoming(due) != now.upcoming(due)),
    ]
    return reduce(DataFrame.unionByName, [rows.select(*STUDENT) for rows in students])


def overview_of(t: Tables, students: DataFrame, dates: Dates) -> DataFrame:
    """The overview's rows of some students, computed from the report tables."""
    own = _matching(attach_branch_label(t.payment_detail.select(*PAYMENT, "CodigoAluno"), t.branches), students)
    payments = _few(own.select(*PAYMENT))  # all lines of these, for the first one names the student
    paid = datasets.payments(_matching(t.payment_ledger, payments), _matching(t.payment_detail, payments), t.branches)
    lessons = _matching(datasets.attendance(t.attendance_report, t.branches), students)
    return summaries.student_overview(
        _matching(datasets.enrolments(t.enrolment_report, t.branches), students),
        datasets.attendance_summary(lessons, F.lit(dates.lesson).cast("date")),
        _matching(paid, students),
        _matching(datasets.debts(t.debt_report, t.branches), students),
        _matching(datasets.receivables(t.receivable_report, t.branches), students),
        F.lit(dates.due).cast("date"),
    )


def changed_students(before: DataFrame, after: DataFrame) -> DataFrame:
    """Per student whose overview rows differ: new, gone or changed, and the amounts
    before and after. Rows are compared with repeats; the date of the latest lesson
    anywhere, which all rows share, is left out."""
    compared = [c for c in schemas.OVERVIEW_COLUMNS if c != "UltimaFreqLancada"]
    both = before.select(*compared, F.lit(1).alias("old"), F.lit(0).alias("new")).unionByName(
        after.select(*compared, F.lit(0).alias("old"), F.lit(1).alias("new"))
    )
    rows = both.repartition(*STUDENT).groupBy(*compared).agg(F.sum("old").alias("old"), F.sum("new").alias("new"))
    amounts = [
        F.max(F.when(F.col(side) > 0, F.col(column))).alias(f"{name}_{when}")
        for name, column in AMOUNTS.items()
        for side, when in (("old", "before"), ("new", "after"))
    ]
    change = F.when(F.sum("old") == 0, "new").when(F.sum("new") == 0, "gone").otherwise("changed")
    students = rows.groupBy(*STUDENT).agg(change.alias("change"), *amounts, F.max(F.col("old") != F.col("new")).alias("_differs"))
    return students.where("_differs").drop("_differs")


def _merged_marker(root: str, version: str) -> str:
    """The file that names the batches of landed pages in a version of the overview."""
    return f"{root}/_runs/{version}/.merged"


def refresh_touched_students(
    spark: SparkSession, tables_dir: str, landed_pages: DataFrame, output_dir: str | None = None
) -> DataFrame:
    """Bring the published overview up to date with newly landed pages, and list who
    changed and how.

    Afterwards the overview and its export equal those of a full refresh with the same
    pages. The first run publishes the overview of the tables as they were before. Pages
    known already add nothing, so a second run lists nobody. A run that stopped after
    logging its pages is made up for by the next one, since every version records which
    batches of pages it holds.
    """
    ensure_checkpoint_dir(spark)
    root = output_root(spark, output_dir)
    log = landed.log_path(root)
    full = RefreshRun(spark, tables_dir, root, with_landed=True)
    current = current_folder(spark, root, OVERVIEW)
    version = current.rsplit("-", 1)[0] if current else None
    if version != full.run_id and not (version and fs.exists(spark, _merged_marker(root, version))):
        current, version = full.staged(OVERVIEW), full.run_id
        publish(spark, root, OVERVIEW, current)
        publish(spark, root, OVERVIEW, full.staged_export(OVERVIEW), export=True)
    if not fs.exists(spark, _merged_marker(root, version)):
        fs.write_text_new(spark, _merged_marker(root, version), "\n".join(batches.committed(spark, log)))
    merged = fs.read_text(spark, _merged_marker(root, version)).split()
    old = read_version(spark, root, OVERVIEW, current)

    landed.append(landed.checked_once(landed_pages), root)
    known = list(batches.committed(spark, log))
    added = sorted(set(known) - set(merged))
    if not added:
        return changed_students(old.limit(0), old.limit(0))
    before = landed.CurrentTables(spark, tables_dir, root, merged)
    after = landed.CurrentTables(spark, tables_dir, root, known)
    was, now = Dates(before), Dates(after)
    new_rows = {report: landed.read_landed(spark, root, report, added) for report in schemas.REPORTS}
    students = _few(touched_students(before, after, new_rows, was, now))

    lesson = F.when(F.col("UltimaFreqLancada").isNotNull(), F.lit(now.lesson).cast("date"))
    others = _matching(old, students, "left_anti").withColumn("UltimaFreqLancada", lesson)
    version = RefreshRun(spark, tables_dir, root, with_landed=True).run_id
    folder = stage_parquet(others.unionByName(overview_of(after, students, now)), root, OVERVIEW, version, branch="Unidade")
    new = read_version(spark, root, OVERVIEW, folder)
    export = stage_csv(new, root, OVERVIEW, version, order=schemas.EXPORT_ORDER[OVERVIEW])
    if not fs.exists(spark, _merged_marker(root, version)):
        fs.write_text_new(spark, _merged_marker(root, version), "\n".join(known))
    publish(spark, root, OVERVIEW, folder)
    publish(spark, root, OVERVIEW, export, export=True)
    return changed_students(_matching(old, students), _matching(new, students))
