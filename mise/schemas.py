"""Column layouts of the report tables and of the published datasets.

Report cells are bound by position, so the order of each list matters: it is
the order in which the upstream report delivers its columns.
"""

# Report column names in delivery order (the cells of one report row).
LEDGER_COLUMNS = [
    "CodigoCobranca", "Nome", "Documento", "ValorExibido", "ImputadoExibido",
    "SaldoExibido", "FormaPagamento", "Conta", "DataPagamento", "Periodo",
    "DataVencimento", "Estado", "Valor", "Imputado", "Saldo",
]
DETAIL_COLUMNS = [
    "CodigoAluno", "Matricula", "Nome", "CodigoCobranca", "Email", "Conceito",
    "Curso", "Parcela", "Valor", "FormaPagamento", "Usuario", "Data", "Estado",
    "Documento", "Endereco", "Bairro", "CEP", "Cidade",
]
DEBT_COLUMNS = [
    "CodigoAluno", "Nome", "Email", "Telefones", "DataVencimento", "Conceito",
    "Parcela", "ValorDivida", "Juro", "TotalDivida", "TipoDivida", "Curso", "Turma",
]
RECEIVABLE_COLUMNS = [
    "CodigoAluno", "Nome", "Telefones", "DataVencimento", "Conceito", "Parcela",
    "Saldo", "Juro", "Valor", "TipoDivida", "Curso", "Turma",
]
ENROLMENT_COLUMNS = [
    "CodigoAluno", "Matricula", "Nome", "Curso", "Turma", "Ciclo",
    "DataMatricula", "Estado", "Telefone", "DataBaixa",
]
ATTENDANCE_COLUMNS = [
    "CodigoAluno", "Nome", "Documento", "Telefone", "Disciplina", "CodigoTurma",
    "CodigoCiclo", "NomeTurma", "DataAula", "HorarioAula", "SalaAula",
    "Professor", "Presente",
]

# Landing columns that end every report table: branch of the session that
# produced the row, page file, 0-based row index in the page, landing time.
LANDING_COLUMNS = ["branch_code", "src_file", "src_pos", "landed_at"]

# Report name (as used in landed page paths) -> (table name, cell columns).
REPORTS = {
    "ledger": ("payment_ledger", LEDGER_COLUMNS),
    "detail": ("payment_detail", DETAIL_COLUMNS),
    "debts": ("debt_report", DEBT_COLUMNS),
    "receivables": ("receivable_report", RECEIVABLE_COLUMNS),
    "enrolments": ("enrolment_report", ENROLMENT_COLUMNS),
    "attendance": ("attendance_report", ATTENDANCE_COLUMNS),
}
# Reports whose rows have a key within their branch: a later version replaces them.
REPORT_KEYS = {"ledger": "CodigoCobranca", "enrolments": "Matricula"}
REPORT_WIDTHS = {name: len(cols) for name, (_, cols) in REPORTS.items()}
REPORT_TABLES = {table: cols for table, cols in REPORTS.values()}

MONEY = "decimal(18,2)"

# Published datasets, in publishing order, with their column lists.
PAYMENTS_COLUMNS = [
    "CodigoCobranca", "Nome", "Documento", "Valor", "Imputado", "Saldo",
    "FormaPagamento", "Conta", "DataRegistro", "Periodo", "DataVencimento",
    "Estado", "Unidade", "CodigoAluno", "Matricula", "Usuario", "DataPagamento",
    "Curso", "_merge", "Ano", "Mes", "Dia",
]
DEBTS_COLUMNS = DEBT_COLUMNS + ["Unidade"]
RECEIVABLES_COLUMNS = RECEIVABLE_COLUMNS + ["Unidade"]
ENROLMENTS_COLUMNS = ENROLMENT_COLUMNS + ["Unidade"]
ENROLMENT_FLOW_COLUMNS = ["Data", "Unidade", "Curso", "Matriculas", "Baixas", "AlunosAtivos"]
ATTENDANCE_DATASET_COLUMNS = ATTENDANCE_COLUMNS + ["Turno", "Unidade"]
ATTENDANCE_COUNT_COLUMNS = ["Ausente", "Justificado", "Presente"]
ATTENDANCE_30D_COLUMNS = ["Ausente_30", "Jutif_30", "Presente_30"]
ATTENDANCE_SUMMARY_COLUMNS = (
    ["Unidade", "CodigoAluno", "NomeTurma", "UltimaPresenca", "UltimaFreqLancada"]
    + ATTENDANCE_COUNT_COLUMNS + ATTENDANCE_30D_COLUMNS
)
PAID_MEASURES = ["Valor_Pago", "Qt_Pagamentos", "Data_Ultimo_Pago"]
OVERDUE_MEASURES = ["Valor_Vencido", "Qt_Parcelas_Vencidas", "Data_Primeiro_Vencimento"]
UPCOMING_MEASURES = [
    "Valor_a_Pagar", "Parcela_Contrato", "Qt_Parcelas_A_Vencer",
    "Qt_Total_Parcelas", "Data_Proximo_Vencimento",
]
OVERVIEW_COLUMNS = (
    ["Unidade", "CodigoAluno", "Nome", "Contratos_ativos"]
    + ATTENDANCE_SUMMARY_COLUMNS[2:]
    + PAID_MEASURES + OVERDUE_MEASURES + UPCOMING_MEASURES
)

# Dataset name -> columns; the order is the order of a refresh.
DATASETS = {
    "cobranca": PAYMENTS_COLUMNS,
    "dividas": DEBTS_COLUMNS,
    "cobros": RECEIVABLES_COLUMNS,
    "det_alunos_curso": ENROLMENTS_COLUMNS,
    "matr_baixas_ativos": ENROLMENT_FLOW_COLUMNS,
    "acad_frequencia": ATTENDANCE_DATASET_COLUMNS,
    "frequencia_sum": ATTENDANCE_SUMMARY_COLUMNS,
    "resumo_alunos_turma": OVERVIEW_COLUMNS,
}

# Columns left out of a dataset's CSV export (the payments sheet has no course).
EXPORT_DROPS = {"cobranca": ["Curso"]}

# Key order of the exported summaries (nulls last), as dashboards list them.
EXPORT_ORDER = {
    "matr_baixas_ativos": ["Data", "Unidade", "Curso"],
    "frequencia_sum": ["Unidade", "CodigoAluno", "NomeTurma"],
    "resumo_alunos_turma": ["Unidade", "CodigoAluno", "Nome", "NomeTurma"],
}
