"""The hand-made case: each published dataset against rows worked out by hand."""

import datetime as dt
from decimal import Decimal

import pytest

from mise.plans import datasets, summaries
from tests import golden

D = dt.date
N_ = None


@pytest.fixture(scope="module")
def case(spark):
    b = golden.branches(spark)
    pay = datasets.payments(golden.ledger(spark), golden.detail(spark), b)
    debts = datasets.debts(golden.debts(spark), b)
    rec = datasets.receivables(golden.receivables(spark), b)
    enr = datasets.enrolments(golden.enrolments(spark), b)
    att = datasets.attendance(golden.attendance(spark), b)
    freq = datasets.attendance_summary(att)
    return dict(payments=pay, debts=debts, receivables=rec, enrolments=enr,
                attendance=att, freq=freq)


def rows(df, cols):
    return sorted((tuple(r[c] for c in cols) for r in df.select(*cols).collect()), key=repr)


def test_payments(case):
    cols = ["Unidade", "CodigoCobranca", "Conta", "DataRegistro", "DataVencimento",
            "CodigoAluno", "DataPagamento", "_merge", "Ano", "Mes", "Dia"]
    want = [
        ("N", "1", "Caixa", D(2019, 3, 2), D(2019, 3, 10), "10", D(2019, 3, 1), "both", "2019", "3", "1"),
        ("N", "2", "Recebimentos - PagSeguro", D(2019, 4, 6), N_, "10", D(2019, 4, 5), "both", "2019", "4", "5"),
        ("N", "3", "", D(2019, 4, 7), N_, "10", D(2019, 4, 7), "both", "2019", "4", "7"),
        ("N", "4", "Caixa", D(2019, 4, 8), N_, N_, N_, "left_only", N_, N_, N_),
        ("N", N_, "Caixa", D(2019, 4, 10), D(2019, 4, 10), "12", D(2019, 4, 9), "both", "2019", "4", "9"),
        ("S", "1", "Caixa", N_, D(2019, 4, 10), "10", N_, "both", N_, N_, N_),
    ]
    assert rows(case["payments"], cols) == sorted(want, key=repr)
    assert case["payments"].columns == golden.schemas.PAYMENTS_COLUMNS


def test_enrolment_flow(case):
    flow = datasets.enrolment_flow(case["enrolments"])
    want = [
        (D(2019, 2, 1), "N", "Gastronomia", 2, 0, 2),
        (D(2019, 3, 1), "N", "CONFEITARIA-PRO", 1, 0, 1),
        (D(2019, 3, 1), "N", "Gastronomia", 1, 1, 0),
        (D(2019, 3, 1), "N", "Sushi", 1, 0, 1),
    ]
    assert rows(flow, flow.columns) == sorted(want, key=repr)


def test_attendance_shift(case):
    got = rows(case["attendance"], ["HorarioAula", "Turno"])
    assert dict(got) == {"11:59": "Manha", "12:00": "Tarde", "17:30": "Tarde", "18:00": "Noite",
                         "00:00": "Manha", "08:00": "Manha", "25:00": "Noite"}


def test_attendance_summary(case):
    want = [
        ("N", "10", "T1", D(2019, 4, 20), D(2019, 4, 30), 1, 0, 2, 1, 0, 1),
        ("N", "10", "T2", D(2019, 2, 1), D(2019, 4, 30), 0, 0, 1, N_, N_, N_),
        ("N", "11", "T1", N_, N_, 0, 1, 0, 0, 1, 0),
    ]
    freq = case["freq"]
    assert rows(freq, freq.columns) == sorted(want, key=repr)


def test_student_overview(case):
    ov = summaries.student_overview(case["enrolments"], case["freq"], case["payments"],
                                    case["debts"], case["receivables"])
    cols = ["Unidade", "CodigoAluno", "Nome", "Contratos_ativos", "NomeTurma", "Valor_Pago",
            "Qt_Pagamentos", "Data_Ultimo_Pago", "Valor_Vencido", "Qt_Parcelas_Vencidas",
            "Data_Primeiro_Vencimento", "Valor_a_Pagar", "Parcela_Contrato",
            "Qt_Parcelas_A_Vencer", "Qt_Total_Parcelas", "Data_Proximo_Vencimento"]
    m = Decimal
    ana = (m("250.50"), 2, D(2019, 4, 5), m("100.00"), 1, D(2019, 3, 10), m("380.00"), m("180.00"), 2, 10, D(2019, 5, 10))
    nothing = (N_,) * 11
    caio = (m("7.00"), 0, D(2019, 4, 9)) + (N_,) * 8
    want = [
        ("N", "10", "Ana", 2, "T1") + ana,
        ("N", "10", "Ana", 2, "T2") + ana,
        ("N", "11", "Bia", N_, "T1") + nothing,
        ("N", "12", "Caio", N_, N_) + caio,
        ("N", "12", "Caio S", N_, N_) + caio,
        ("S", "10", "Davi", 1, N_, m("0.00"), 1) + (N_,) * 9,
        ("S", "20", N_, N_, N_, N_, N_, N_, m("60.00"), 1, D(2019, 4, 15)) + (N_,) * 5,
        ("S", "30", N_, N_, N_) + (N_,) * 6 + (m("50.00"), m("50.00"), 1, 1, D(2019, 4, 16)),
    ]
    assert rows(ov, cols) == sorted(want, key=repr)
    assert ov.columns == golden.schemas.OVERVIEW_COLUMNS


def test_debts_keep_null_type(case):
    got = rows(case["debts"], ["CodigoAluno", "Conceito"])
    assert ("10", None) in got and ("10", "Juro") not in got
