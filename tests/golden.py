"""A small hand-made case with two branches, N and S.

All names, ids and amounts are made up for the test. Unlisted report cells
are filled with deterministic text; rows are in source order.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from mise import schemas

BRANCH_CODES = {"N": 1, "S": 2}


def report(spark: SparkSession, columns: list[str], rows: list[dict]) -> DataFrame:
    """A report table: the given cells, other cells filled, landing columns added."""
    out = []
    for i, r in enumerate(rows):
        cells = [r.get(c, f"{c}-{i}") for c in columns]
        out.append((*cells, BRANCH_CODES[r["Unidade"]], "report/page-00001.json", i,
                    dt.datetime(2024, 6, 30, 22, 0)))
    schema = ", ".join(f"`{c}` string" for c in columns)
    schema += ", branch_code bigint, src_file string, src_pos int, landed_at timestamp_ntz"
    return spark.createDataFrame(out, schema)


def branches(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(
        [(1, "N", "North", "NN", dt.date(2010, 1, 1), True),
         (2, "S", "South", "SS", dt.date(2011, 1, 1), None)],
        "branch_code bigint, branch_label string, city string, state_code string, opened_on date, active boolean",
    )


def ledger(spark):
    rows = [
        dict(Unidade="N", CodigoCobranca="1", Conta="Caixa", DataPagamento="02/03/2019", DataVencimento="10/03/2019", Estado="confirmado", Valor="100.00"),
        dict(Unidade="N", CodigoCobranca="2", Conta=None, DataPagamento="6/4/2019", DataVencimento="00/00/0000", Estado="confirmado", Valor="150.50"),
        dict(Unidade="N", CodigoCobranca="3", Conta="", DataPagamento="07/04/2019", DataVencimento="", Estado="anulado", Valor="999.00"),
        dict(Unidade="N", CodigoCobranca="4", Conta="Caixa", DataPagamento="08/04/2019", DataVencimento="31/02/2019", Estado="confirmado", Valor="40.00"),
        dict(Unidade="N", CodigoCobranca=None, Conta="Caixa", DataPagamento="10/04/2019", DataVencimento="10/04/2019", Estado="confirmado", Valor="7.00"),
        dict(Unidade="S", CodigoCobranca="1", Conta="Caixa", DataPagamento="", DataVencimento="10/04/2019", Estado="confirmado", Valor=None),
    ]
    return report(spark, schemas.LEDGER_COLUMNS, rows)


def detail(spark):
    rows = [
        dict(Unidade="N", CodigoCobranca="1", CodigoAluno="10", Data="01/03/2019"),
        dict(Unidade="N", CodigoCobranca="1", CodigoAluno="09", Data="28/02/2019"),
        dict(Unidade="N", CodigoCobranca="2", CodigoAluno="10", Data="05/04/2019"),
        dict(Unidade="N", CodigoCobranca="3", CodigoAluno="10", Data="07/04/2019"),
        dict(Unidade="N", CodigoCobranca="8", CodigoAluno="11", Data="01/04/2019"),
        dict(Unidade="N", CodigoCobranca=None, CodigoAluno="12", Data="09/04/2019"),
        dict(Unidade="S", CodigoCobranca="1", CodigoAluno="10", Data=""),
    ]
    return report(spark, schemas.DETAIL_COLUMNS, rows)


def debts(spark):
    rows = [
        dict(Unidade="N", CodigoAluno="10", DataVencimento="10/03/2019", Conceito="Mensalidade", Parcela="2", ValorDivida="80.00"),
        dict(Unidade="N", CodigoAluno="10", DataVencimento="10/04/2019", Conceito=None, Parcela=None, ValorDivida="20.00"),
        dict(Unidade="N", CodigoAluno="10", DataVencimento="10/06/2019", Conceito="Juro", Parcela="2", ValorDivida="5.00"),
        dict(Unidade="S", CodigoAluno="20", DataVencimento="15/04/2019", Conceito="Mensalidade", Parcela="1", ValorDivida="60.00"),
    ]
    return report(spark, schemas.DEBT_COLUMNS, rows)


def receivables(spark):
    rows = [
        dict(Unidade="N", CodigoAluno="10", DataVencimento="15/04/2019", Conceito="Mensalidade", Parcela="3", Saldo="200.00"),
        dict(Unidade="N", CodigoAluno="10", DataVencimento="10/05/2019", Conceito="Mensalidade", Parcela="9", Saldo="200.00"),
        dict(Unidade="N", CodigoAluno="10", DataVencimento="10/06/2019", Conceito="Mensalidade", Parcela="10", Saldo="180.00"),
        dict(Unidade="N", CodigoAluno="10", DataVencimento="10/07/2019", Conceito="Juro", Parcela="11", Saldo="3.00"),
        dict(Unidade="S", CodigoAluno="30", DataVencimento="16/04/2019", Conceito="Mensalidade", Parcela="1", Saldo="50.00"),
        dict(Unidade="S", CodigoAluno="30", DataVencimento="", Conceito="Mensalidade", Parcela="2", Saldo="50.00"),
    ]
    return report(spark, schemas.RECEIVABLE_COLUMNS, rows)


def enrolments(spark):
    rows = [
        dict(Unidade="N", CodigoAluno="10", Matricula="100", Nome="Ana", Curso="Gastronomia", DataMatricula="01/02/2019", Estado="habilitada", DataBaixa=""),
        dict(Unidade="N", CodigoAluno="10", Matricula="101", Nome="Ana", Curso="CONFEITARIA-PRO", DataMatricula="01/03/2019", Estado="Habilitada", DataBaixa=""),
        dict(Unidade="N", CodigoAluno="11", Matricula="102", Nome="Bia", Curso="Gastronomia", DataMatricula="01/02/2019", Estado="inhabilitada", DataBaixa="01/03/2019"),
        dict(Unidade="N", CodigoAluno="12", Matricula="103", Nome="Caio", Curso="Gastronomia", DataMatricula="01/03/2019", Estado="inhabilitada", DataBaixa="20/03/2019"),
        dict(Unidade="N", CodigoAluno="12", Matricula="104", Nome="Caio S", Curso="Sushi", DataMatricula="01/03/2019", Estado="habilitada", DataBaixa=""),
        dict(Unidade="S", CodigoAluno="10", Matricula="100", Nome="Davi", Curso="Cozinheiro", DataMatricula="", Estado="habilitada", DataBaixa=""),
    ]
    return report(spark, schemas.ENROLMENT_COLUMNS, rows)


def attendance(spark):
    rows = [
        dict(Unidade="N", CodigoAluno="10", NomeTurma="T1", DataAula="30/03/2019", HorarioAula="11:59", SalaAula="Cozinha 1", Presente="Presente"),
        dict(Unidade="N", CodigoAluno="10", NomeTurma="T1", DataAula="31/03/2019", HorarioAula="12:00", SalaAula="Cozinha 1", Presente="Ausente"),
        dict(Unidade="N", CodigoAluno="10", NomeTurma="T1", DataAula="20/04/2019", HorarioAula="17:30", SalaAula="Cozinha 2", Presente="Presente"),
        dict(Unidade="N", CodigoAluno="10", NomeTurma="T2", DataAula="01/02/2019", HorarioAula="18:00", SalaAula="Cozinha 1", Presente="Presente"),
        dict(Unidade="N", CodigoAluno="11", NomeTurma="T1", DataAula="21/04/2019", HorarioAula="00:00", SalaAula="Cozinha 1", Presente="Justificado"),
        dict(Unidade="N", CodigoAluno="12", NomeTurma="T1", DataAula="22/04/2019", HorarioAula="08:00", SalaAula="cozinha 1", Presente="Presente"),
        dict(Unidade="S", CodigoAluno="10", NomeTurma="T1", DataAula="30/04/2019", HorarioAula="25:00", SalaAula="Sala 3", Presente="Presente"),
    ]
    return report(spark, schemas.ATTENDANCE_COLUMNS, rows)


def write_tables(spark: SparkSession, folder: str) -> str:
    """Write the case as a tables folder (one Parquet dataset per table)."""
    tables = {
        "branches": branches(spark),
        "payment_ledger": ledger(spark),
        "payment_detail": detail(spark),
        "debt_report": debts(spark),
        "receivable_report": receivables(spark),
        "enrolment_report": enrolments(spark),
        "attendance_report": attendance(spark),
    }
    for name, df in tables.items():
        df.write.parquet(f"{folder}/{name}.parquet")
    return folder
