"""The eight published report datasets, as functions of DataFrames.

Inputs are the report tables (text cells plus landing columns) and the
branches dimension; outputs carry the published column names and types.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mise import schemas
from mise.functions import (
    date_parts,
    lesson_shift,
    parse_date,
    parse_date_strict,
    parse_money_strict,
)
from mise.operators import (
    attach_branch_label,
    broadcast_if_small,
    count_where,
    first_in_source_order,
    not_equal_keep_null,
)

# Account given to a ledger payment that names none (null, not empty text).
DEFAULT_ACCOUNT = "Recebimentos - PagSeguro"
# Charge type of the interest lines left out of the debts and receivables.
INTEREST_CONCEPT = "Juro"
# Kitchen rooms and the attendance statuses counted in the summary.
KITCHEN_ROOM = "Cozinha"
PRESENT = "Presente"
ATTENDANCE_STATUSES = ["Ausente", "Justificado", "Presente"]
# Length of the recent attendance window, in days before the latest lesson.
RECENT_DAYS = 30


def payment_key(unit: Column | str, payment_id: Column | str) -> Column:
    """Branch label and payment id joined by '_'; null when either is null."""
    unit = F.col(unit) if isinstance(unit, str) else unit
    payment_id = F.col(payment_id) if isinstance(payment_id, str) else payment_id
    return F.concat(unit, F.lit("_"), payment_id)


def _ledger_columns(payment_date: str) -> list:
    """The typed ledger columns; the ledger's payment date is named payment_date."""
    return [
        "CodigoCobranca", "Nome", "Documento",
        parse_money_strict("Valor", "ledger Valor").alias("Valor"),
        "Imputado", "Saldo", "FormaPagamento",
        F.coalesce(F.col("Conta"), F.lit(DEFAULT_ACCOUNT)).alias("Conta"),
        parse_date_strict("DataPagamento", "ledger DataPagamento").alias(payment_date),
        "Periodo",
        parse_date("DataVencimento").alias("DataVencimento"),
        "Estado", "Unidade",
    ]


def typed_ledger(ledger: DataFrame, branches: DataFrame) -> DataFrame:
    """The ledger typed for use: strict payment date, lenient due date,
    decimal amount, default account; display-text amounts dropped; branch
    label and the payment key (chave_unica) added."""
    return attach_branch_label(ledger, branches).select(
        *_ledger_columns("DataPagamento"),
        payment_key("Unidade", "CodigoCobranca").alias("chave_unica"),
    )


def typed_detail(detail: DataFrame, branches: DataFrame) -> DataFrame:
    """Payment detail lines with a typed date, branch label and payment key."""
    return attach_branch_label(detail, branches).select(
        *[parse_date(c).alias(c) if c == "Data" else F.col(c) for c in schemas.DETAIL_COLUMNS],
        "Unidade",
        payment_key("Unidade", "CodigoCobranca").alias("chave_unica"),
    )


def payments(ledger: DataFrame, detail: DataFrame, branches: DataFrame) -> DataFrame:
    """cobranca: every ledger row enriched from the first detail line of its payment.

    The detail report is less exact but names the student, enrolment, staff
    user, payment date and course; its first line per (branch, payment id),
    in delivery order and a null id included, is joined to each ledger row,
    null id matching null id within the branch. The ledger's own date
    becomes DataRegistro and the detail date DataPagamento.
    """
    def first_lines(lines: DataFrame, keys: list[str]) -> DataFrame:
        first = first_in_source_order(lines, keys, ["CodigoAluno", "Matricula", "Usuario", "Data", "Curso"])
        line = F.struct("CodigoAluno", "Matricula", "Usuario", parse_date("Data").alias("DataPagamento"), "Curso")
        return first.select(*keys, line.alias("_line"))

    has_id = F.col("CodigoCobranca").isNotNull()
    by_id = first_lines(detail.where(has_id), ["branch_code", "CodigoCobranca"]).select(
        F.col("branch_code").alias("_branch"), F.col("CodigoCobranca").alias("_id"), "_line"
    )
    # One line per branch answers all ledger rows without an id. These rows may be many,
    # so in the join by id they get keys that match nothing and are dealt out evenly.
    no_id = broadcast_if_small(
        first_lines(detail.where(~has_id), ["branch_code"]).select(
            F.col("branch_code").alias("_null_branch"), F.col("_line").alias("_null_line")
        )
    )
    spread = F.concat(F.lit("\u0000"), F.xxhash64("src_file", "src_pos").cast("string"))
    typed = attach_branch_label(ledger, branches).select(
        "branch_code", F.coalesce("CodigoCobranca", spread).alias("_key"), *_ledger_columns("DataRegistro")
    )
    joined = (
        typed.join(by_id, (F.col("branch_code") == F.col("_branch")) & (F.col("_key") == F.col("_id")), "left")
        .join(no_id, (F.col("branch_code") == F.col("_null_branch")) & ~has_id, "left")
        .withColumn("_found", F.coalesce("_line", "_null_line"))
        .select("*", "_found.*", F.col("_found").isNotNull().alias("_matched"))
    )
    merge = F.when(F.col("_matched"), F.lit("both")).otherwise(F.lit("left_only"))
    return joined.select(
        *schemas.PAYMENTS_COLUMNS[:18],
        merge.alias("_merge"),
        *date_parts("DataPagamento"),
    )


def _typed_report(report: DataFrame, branches: DataFrame, columns: list[str], dates: list[str]) -> DataFrame:
    labelled = attach_branch_label(report, branches)
    cells = [parse_date(c).alias(c) if c in dates else F.col(c) for c in columns]
    return labelled.select(*cells, "Unidade")


def typed_debts(debt_report: DataFrame, branches: DataFrame) -> DataFrame:
    """The debt report typed, interest lines included."""
    return _typed_report(debt_report, branches, schemas.DEBT_COLUMNS, ["DataVencimento"])


def typed_receivables(receivable_report: DataFrame, branches: DataFrame) -> DataFrame:
    """The receivable report typed, interest lines included."""
    return _typed_report(receivable_report, branches, schemas.RECEIVABLE_COLUMNS, ["DataVencimento"])


def debts(debt_report: DataFrame, branches: DataFrame) -> DataFrame:
    """dividas: overdue charges without interest lines; amounts stay text.

    The interest test is exact: a null, 'juro' or 'Juro ' charge type stays.
    """
    kept = debt_report.where(not_equal_keep_null("Conceito", INTEREST_CONCEPT))
    return _typed_report(kept, branches, schemas.DEBT_COLUMNS, ["DataVencimento"])


def receivables(receivable_report: DataFrame, branches: DataFrame) -> DataFrame:
    """cobros: expected future charges without interest lines; amounts stay text."""
    kept = receivable_report.where(not_equal_keep_null("Conceito", INTEREST_CONCEPT))
    return _typed_report(kept, branches, schemas.RECEIVABLE_COLUMNS, ["DataVencimento"])


def enrolments(enrolment_report: DataFrame, branches: DataFrame) -> DataFrame:
    """det_alunos_curso: the enrolment report with typed dates.

    An empty withdrawal date (never withdrawn) becomes null.
    """
    return _typed_report(
        enrolment_report, branches, schemas.ENROLMENT_COLUMNS, ["DataMatricula", "DataBaixa"]
    )


def attendance(attendance_report: DataFrame, branches: DataFrame) -> DataFrame:
    """acad_frequencia: the attendance report with its lesson date and shift."""
    labelled = attach_branch_label(attendance_report, branches)
    cells = [
        parse_date(c).alias(c) if c == "DataAula" else F.col(c)
        for c in schemas.ATTENDANCE_COLUMNS
    ]
    return labelled.select(*cells, lesson_shift("HorarioAula").alias("Turno"), "Unidade")


def enrolment_flow(enrolments_ds: DataFrame, keep_lost_withdrawals: bool = False) -> DataFrame:
    """matr_baixas_ativos: daily enrolments, withdrawals and net change per
    branch and course.

    Each enrolment contributes an enrolment event on DataMatricula and a
    withdrawal event on DataBaixa; one aggregation counts both (a single
    shuffle, partial counts before it). Only days with an enrolment are
    published, so a withdrawal on a day without enrolments in that course is
    not shown; keep_lost_withdrawals=True keeps those days too.
    """
    base = enrolments_ds.where(
        F.col("Matricula").isNotNull() & F.col("Unidade").isNotNull() & F.col("Curso").isNotNull()
    )
    events = base.select(
        "Unidade", "Curso",
        F.explode(
            F.array(
                F.struct(F.col("DataMatricula").alias("Data"), F.lit(1).alias("e"), F.lit(0).alias("w")),
                F.struct(F.col("DataBaixa").alias("Data"), F.lit(0).alias("e"), F.lit(1).alias("w")),
            )
        ).alias("ev"),
    ).select("Unidade", "Curso", "ev.*").where(F.col("Data").isNotNull())
    flow = events.groupBy("Data", "Unidade", "Curso").agg(
        F.sum("e").cast("bigint").alias("Matriculas"),
        F.sum("w").cast("bigint").alias("Baixas"),
    )
    if not keep_lost_withdrawals:
        flow = flow.where(F.col("Matriculas") > 0)
    return flow.select(
        "Data", "Unidade", "Curso", "Matriculas", "Baixas",
        (F.col("Matriculas") - F.col("Baixas")).alias("AlunosAtivos"),
    )


def latest_lesson(attendance_ds: DataFrame) -> Column:
    """Latest lesson date over all attendance rows, as a scalar subquery."""
    return attendance_ds.agg(F.max("DataAula")).scalar()


def kitchen_rows(attendance_ds: DataFrame) -> DataFrame:
    """Attendance rows in a kitchen room with a status and a full student-class key."""
    return attendance_ds.where(
        F.col("SalaAula").contains(KITCHEN_ROOM)
        & F.col("Presente").isNotNull()
        & F.col("Unidade").isNotNull()
        & F.col("CodigoAluno").isNotNull()
        & F.col("NomeTurma").isNotNull()
    )


def attendance_summary(attendance_ds: DataFrame, anchor: Column | None = None) -> DataFrame:
    """frequencia_sum: per student and class, kitchen attendance totals, the
    last 31 days and the last presence.

    One grouping computes what would otherwise be three aggregations and two
    outer joins. The anchor A (latest lesson anywhere) is a scalar subquery.
    The recent counts are null, not 0, for a student-class without a recent
    kitchen row; the last presence and the anchor are null for one never
    present. `anchor` overrides A (used when summarising part of the data).
    """
    anchor = latest_lesson(attendance_ds) if anchor is None else anchor
    # The anchor is projected once and referred to by name, so the plan
    # computes its subquery once.
    rows = kitchen_rows(attendance_ds).select(
        "Unidade", "CodigoAluno", "NomeTurma", "DataAula", "Presente", anchor.alias("_anchor"),
    ).select(
        "*",
        (F.col("DataAula") >= F.date_sub(F.col("_anchor"), RECENT_DAYS)).alias("_recent"),
        F.col("Presente").contains(PRESENT).alias("_present"),
    )
    recent_names = dict(zip(ATTENDANCE_STATUSES, schemas.ATTENDANCE_30D_COLUMNS))
    agg = rows.groupBy("Unidade", "CodigoAluno", "NomeTurma").agg(
        F.max(F.when(F.col("_present"), F.col("DataAula"))).alias("UltimaPresenca"),
        F.max(F.when(F.col("_present"), F.col("_anchor"))).alias("UltimaFreqLancada"),
        *[count_where(F.col("Presente") == s).alias(s) for s in ATTENDANCE_STATUSES],
        count_where(F.col("_recent")).alias("_n_recent"),
        *[
            count_where(F.col("_recent") & (F.col("Presente") == s)).alias(recent_names[s])
            for s in ATTENDANCE_STATUSES
        ],
    )
    has_recent = F.col("_n_recent") > 0
    return agg.select(
        "Unidade", "CodigoAluno", "NomeTurma", "UltimaPresenca", "UltimaFreqLancada",
        *[F.col(s).cast("bigint").alias(s) for s in ATTENDANCE_STATUSES],
        *[
            F.when(has_recent, F.col(c)).cast("bigint").alias(c)
            for c in schemas.ATTENDANCE_30D_COLUMNS
        ],
    )
