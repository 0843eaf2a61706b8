-- Rows delivered more than once within each report table.
SELECT 'payment_ledger' AS report_table, CAST(sum(n) AS BIGINT) AS rows, CAST(count(*) AS BIGINT) AS distinct_rows, CAST(sum(n) - count(*) AS BIGINT) AS repeated_rows, CAST(max(n) AS BIGINT) AS largest_group FROM (SELECT count(*) AS n FROM payment_ledger GROUP BY "CodigoCobranca", "Nome", "Documento", "ValorExibido", "ImputadoExibido", "SaldoExibido", "FormaPagamento", "Conta", "DataPagamento", "Periodo", "DataVencimento", "Estado", "Valor", "Imputado", "Saldo", branch_code)
UNION ALL
SELECT 'payment_detail' AS report_table, CAST(sum(n) AS BIGINT) AS rows, CAST(count(*) AS BIGINT) AS distinct_rows, CAST(sum(n) - count(*) AS BIGINT) AS repeated_rows, CAST(max(n) AS BIGINT) AS largest_group FROM (SELECT count(*) AS n FROM payment_detail GROUP BY "CodigoAluno", "Matricula", "Nome", "CodigoCobranca", "Email", "Conceito", "Curso", "Parcela", "Valor", "FormaPagamento", "Usuario", "Data", "Estado", "Documento", "Endereco", "Bairro", "CEP", "Cidade", branch_code)
UNION ALL
SELECT 'debt_report' AS report_table, CAST(sum(n) AS BIGINT) AS rows, CAST(count(*) AS BIGINT) AS distinct_rows, CAST(sum(n) - count(*) AS BIGINT) AS repeated_rows, CAST(max(n) AS BIGINT) AS largest_group FROM (SELECT count(*) AS n FROM debt_report GROUP BY "CodigoAluno", "Nome", "Email", "Telefones", "DataVencimento", "Conceito", "Parcela", "ValorDivida", "Juro", "TotalDivida", "TipoDivida", "Curso", "Turma", branch_code)
UNION ALL
SELECT 'receivable_report' AS report_table, CAST(sum(n) AS BIGINT) AS rows, CAST(count(*) AS BIGINT) AS distinct_rows, CAST(sum(n) - count(*) AS BIGINT) AS repeated_rows, CAST(max(n) AS BIGINT) AS largest_group FROM (SELECT count(*) AS n FROM receivable_report GROUP BY "CodigoAluno", "Nome", "Telefones", "DataVencimento", "Conceito", "Parcela", "Saldo", "Juro", "Valor", "TipoDivida", "Curso", "Turma", branch_code)
UNION ALL
SELECT 'enrolment_report' AS report_table, CAST(sum(n) AS BIGINT) AS rows, CAST(count(*) AS BIGINT) AS distinct_rows, CAST(sum(n) - count(*) AS BIGINT) AS repeated_rows, CAST(max(n) AS BIGINT) AS largest_group FROM (SELECT count(*) AS n FROM enrolment_report GROUP BY "CodigoAluno", "Matricula", "Nome", "Curso", "Turma", "Ciclo", "DataMatricula", "Estado", "Telefone", "DataBaixa", branch_code)
UNION ALL
SELECT 'attendance_report' AS report_table, CAST(sum(n) AS BIGINT) AS rows, CAST(count(*) AS BIGINT) AS distinct_rows, CAST(sum(n) - count(*) AS BIGINT) AS repeated_rows, CAST(max(n) AS BIGINT) AS largest_group FROM (SELECT count(*) AS n FROM attendance_report GROUP BY "CodigoAluno", "Nome", "Documento", "Telefone", "Disciplina", "CodigoTurma", "CodigoCiclo", "NomeTurma", "DataAula", "HorarioAula", "SalaAula", "Professor", "Presente", branch_code)
