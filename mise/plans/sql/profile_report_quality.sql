-- Nulls, empty texts and unparseable dates per report column.
SELECT 'payment_ledger' AS report_table, 'CodigoCobranca' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE "CodigoCobranca" IS NULL) AS BIGINT) AS nulls, CAST(count(*) FILTER (WHERE "CodigoCobranca" = '') AS BIGINT) AS empties, CAST(NULL AS BIGINT) AS bad_dates FROM payment_ledger
UNION ALL
SELECT 'payment_ledger' AS report_table, 'Nome' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE "Nome" IS NULL) AS BIGINT) AS nulls, CAST(count(*) FILTER (WHERE "Nome" = '') AS BIGINT) AS empties, CAST(NULL AS BIGINT) AS bad_dates FROM payment_ledger
UNION ALL
SELECT 'payment_ledger' AS report_table, 'Documento' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE "Documento" IS NULL) AS BIGINT) AS nulls, CAST(count(*) FILTER (WHERE "Documento" = '') AS BIGINT) AS empties, CAST(NULL AS BIGINT) AS bad_dates FROM payment_ledger
UNION ALL
SELECT 'payment_ledger' AS report_table, 'ValorExibido' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE "ValorExibido" IS NULL) AS BIGINT) AS nulls, CAST(count(*) FILTER (WHERE "ValorExibido" = '') AS BIGINT) AS empties, CAST(NULL AS BIGINT) AS bad_dates FROM payment_ledger
UNION ALL
SELECT 'payment_ledger' AS report_table, 'ImputadoExibido' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE "ImputadoExibido" IS NULL) AS BIGINT) AS nulls, CAST(count(*) FILTER (WHERE "ImputadoExibido" = '') AS BIGINT) AS empties, CAST(NULL AS BIGINT) AS bad_dates FROM payment_ledger
UNION ALL
SELECT 'payment_ledger' AS report_table, 'SaldoExibido' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE "SaldoExibido" IS NULL) AS BIGINT) AS nulls, CAST(count(*) FILTER (WHERE "SaldoExibido" = '') AS BIGINT) AS empties, CAST(NULL AS BIGINT) AS bad_dates FROM payment_ledger
UNION ALL
SELECT 'payment_ledger' AS report_table, 'FormaPagamento' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE "FormaPagamento" IS NULL) AS BIGINT) AS nulls, CAST(count(*) FILTER (WHERE "FormaPagamento" = '') AS BIGINT) AS empties, CAST(NULL AS BIGINT) AS bad_dates FROM payment_ledger
UNION ALL
SELECT 'payment_ledger' AS report_table, 'Conta' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE "Conta" IS NULL) AS BIGINT) AS nulls, CAST(count(*) FILTER (WHERE "Conta" = '') AS BIGINT) AS empties, CAST(NULL AS BIGINT) AS bad_dates FROM payment_ledger
UNION ALL
SELECT 'payment_ledger' AS report_table, 'DataPagamento' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE "DataPagamento" IS NULL) AS BIGINT) AS nulls, CAST(count(*) FILTER (WHERE "DataPagamento" = '') AS BIGINT) AS empties, CAST(count(*) FILTER (WHERE "DataPagamento" IS NOT NULL AND "DataPagamento" <> '' AND CASE WHEN regexp_full_match("DataPagamento", '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime("DataPagamento", '%d/%m/%Y') AS DATE) END IS NULL) AS BIGINT) AS bad_dates FROM payment_ledger
UNION ALL
SELECT 'payment_ledger' AS report_table, 'Periodo' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE "Periodo" IS NULL) AS BIGINT) AS nulls, CAST(count(*) FILTER (WHERE "Periodo" = '') AS BIGINT) AS empties, CAST(NULL AS BIGINT) AS bad_dates FROM payment_ledger
UNION ALL
SELECT 'payment_ledger' AS report_table, 'DataVencimento' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE "DataVencimento" IS NULL) AS BIGINT) AS nulls, CAST(count(*) FILTER (WHERE "DataVencimento" = '') AS BIGINT) AS empties, CAST(count(*) FILTER (WHERE "DataVencimento" IS NOT NULL AND "DataVencimento" <> '' AND CASE WHEN regexp_full_match("DataVencimento", '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime("DataVencimento", '%d/%m/%Y') AS DATE) END IS NULL) AS BIGINT) AS bad_dates FROM payment_ledger
UNION ALL
SELECT 'payment_ledger' AS report_table, 'Estado' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE "Estado" IS NULL) AS BIGINT) AS nulls, CAST(count(*) FILTER (WHERE "Estado" = '') AS BIGINT) AS empties, CAST(NULL AS BIGINT) AS bad_dates FROM payment_ledger
UNION ALL
SELECT 'payment_ledger' AS report_table, 'Valor' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE "Valor" IS NULL) AS BIGINT) AS nulls, CAST(count(*) FILTER (WHERE "Valor" = '') AS BIGINT) AS empties, CAST(NULL AS BIGINT) AS bad_dates FROM payment_ledger
UNION ALL
SELECT 'payment_ledger' AS report_table, 'Imputado' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE "Imputado" IS NULL) AS BIGINT) AS nulls, CAST(count(*) FILTER (WHERE "Imputado" = '') AS BIGINT) AS empties, CAST(NULL AS BIGINT) AS bad_dates FROM payment_ledger
UNION ALL
SELECT 'payment_ledger' AS report_table, 'Saldo' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE "Saldo" IS NULL) AS BIGINT) AS nulls, CAST(count(*) FILTER (WHERE "Saldo" = '') AS BIGINT) AS empties, CAST(NULL AS BIGINT) AS bad_dates FROM payment_ledger
UNION ALL
SELECT 'payment_detail' AS report_table, 'CodigoAluno' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE "CodigoAluno" IS NULL) AS BIGINT) AS nulls, CAST(count(*) FILTER (WHERE "CodigoAluno" = '') AS BIGINT) AS empties, CAST(NULL AS BIGINT) AS bad_dates FROM payment_detail
UNION ALL
SELECT 'payment_detail' AS report_table, 'Matricula' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE "Matricula" IS NULL) AS BIGINT) AS nulls, CAST(count(*) FILTER (WHERE "Matricula" = '') AS BIGINT) AS empties, CAST(NULL AS BIGINT) AS bad_dates FROM payment_detail
UNION ALL
SELECT 'payment_detail' AS report_table, 'Nome' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE "Nome" IS NULL) AS BIGINT) AS nulls, CAST(count(*) FILTER (WHERE "Nome" = '') AS BIGINT) AS empties, CAST(NULL AS BIGINT) AS bad_dates FROM payment_detail
UNION ALL
SELECT 'payment_detail' AS report_table, 'CodigoCobranca' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE "CodigoCobranca" IS NULL) AS BIGINT) AS nulls, CAST(count(*) FILTER (WHERE "CodigoCobranca" = '') AS BIGINT) AS empties, CAST(NULL AS BIGINT) AS bad_dates FROM payment_detail
UNION ALL
SELECT 'payment_detail' AS report_table, 'Email' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE "Email" IS NULL) AS BIGINT) AS nulls, CAST(count(*) FILTER (WHERE "Email" = '') AS BIGINT) AS empties, CAST(NULL AS BIGINT) AS bad_dates FROM payment_detail
UNION ALL
SELECT 'payment_detail' AS report_table, 'Conceito' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE "Conceito" IS NULL) AS BIGINT) AS nulls, CAST(count(*) FILTER (WHERE "Conceito" = '') AS BIGINT) AS empties, CAST(NULL AS BIGINT) AS bad_dates FROM payment_detail
UNION ALL
SELECT 'payment_detail' AS report_table, 'Curso' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE "Curso" IS NULL) AS BIGINT) AS nulls, CAST(count(*) FILTER (WHERE "Curso" = '') AS BIGINT) AS empties, CAST(NULL AS BIGINT) AS bad_dates FROM payment_detail
UNION ALL
SELECT 'payment_detail' AS report_table, 'Parcela' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE "Parcela" IS NULL) AS BIGINT) AS nulls, CAST(count(*) FILTER (WHERE "Parcela" = '') AS BIGINT) AS empties, CAST(NULL AS BIGINT) AS bad_dates FROM payment_detail
UNION ALL
SELECT 'payment_detail' AS report_table, 'Valor' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE "Valor" IS NULL) AS BIGINT) AS nulls, CAST(count(*) FILTER (WHERE "Valor" = '') AS BIGINT) AS empties, CAST(NULL AS BIGINT) AS bad_dates FROM payment_detail
UNION ALL
SELECT 'payment_detail' AS report_table, 'FormaPagamento' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE "FormaPagamento" IS NULL) AS BIGINT) AS nulls, CAST(count(*) FILTER (WHERE "FormaPagamento" = '') AS BIGINT) AS empties, CAST(NULL AS BIGINT) AS bad_dates FROM payment_detail
UNION ALL
SELECT 'payment_detail' AS report_table, 'Usuario' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE "Usuario" IS NULL) AS BIGINT) AS nulls, CAST(count(*) FILTER (WHERE "Usuario" = '') AS BIGINT) AS empties, CAST(NULL AS BIGINT) AS bad_dates FROM payment_detail
UNION ALL
SELECT 'payment_detail' AS report_table, 'Data' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE "Data" IS NULL) AS BIGINT) AS nulls, CAST(count(*) FILTER (WHERE "Data" = '') AS BIGINT) AS empties, CAST(count(*) FILTER (WHERE "Data" IS NOT NULL AND "Data" <> '' AND CASE WHEN regexp_full_match("Data", '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime("Data", '%d/%m/%Y') AS DATE) END IS NULL) AS BIGINT) AS bad_dates FROM payment_detail
UNION ALL
SELECT 'payment_detail' AS report_table, 'Estado' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE "Estado" IS NULL) AS BIGINT) AS nulls, CAST(count(*) FILTER (WHERE "Estado" = '') AS BIGINT) AS empties, CAST(NULL AS BIGINT) AS bad_dates FROM payment_detail
UNION ALL
SELECT 'payment_detail' AS report_table, 'Documento' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE "Documento" IS NULL) AS BIGINT) AS nulls, CAST(count(*) FILTER (WHERE "Documento" = '') AS BIGINT) AS empties, CAST(NULL AS BIGINT) AS bad_dates FROM payment_detail
UNION ALL
SELECT 'payment_detail' AS report_table, 'Endereco' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE "Endereco" IS NULL) AS BIGINT) AS nulls, CAST(count(*) FILTER (WHERE "Endereco" = '') AS BIGINT) AS empties, CAST(NULL AS BIGINT) AS bad_dates FROM payment_detail
UNION ALL
SELECT 'payment_detail' AS report_table, 'Bairro' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE "Bairro" IS NULL) AS BIGINT) AS nulls, CAST(count(*) FILTER (WHERE "Bairro" = '') AS BIGINT) AS empties, CAST(NULL AS BIGINT) AS bad_dates FROM payment_detail
UNION ALL
SELECT 'payment_detail' AS report_table, 'CEP' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE "CEP" IS NULL) AS BIGINT) AS nulls, CAST(count(*) FILTER (WHERE "CEP" = '') AS BIGINT) AS empties, CAST(NULL AS BIGINT) AS bad_dates FROM payment_detail
UNION ALL
SELECT 'payment_detail' AS report_table, 'Cidade' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE "Cidade" IS NULL) AS BIGINT) AS nulls, CAST(count(*) FILTER (WHERE "Cidade" = '') AS BIGINT) AS empties, CAST(NULL AS BIGINT) AS bad_dates FROM payment_detail
UNION ALL
SELECT 'debt_report' AS report_table, 'CodigoAluno' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE "CodigoAluno" IS NULL) AS BIGINT) AS nulls, CAST(count(*) FILTER (WHERE "CodigoAluno" = '') AS BIGINT) AS empties, CAST(NULL AS BIGINT) AS bad_dates FROM debt_report
UNION ALL
SELECT 'debt_report' AS report_table, 'Nome' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE "Nome" IS NULL) AS BIGINT) AS nulls, CAST(count(*) FILTER (WHERE "Nome" = '') AS BIGINT) AS empties, CAST(NULL AS BIGINT) AS bad_dates FROM debt_report
UNION ALL
SELECT 'debt_report' AS report_table, 'Email' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE "Email" IS NULL) AS BIGINT) AS nulls, CAST(count(*) FILTER (WHERE "Email" = '') AS BIGINT) AS empties, CAST(NULL AS BIGINT) AS bad_dates FROM debt_report
UNION ALL
SELECT 'debt_report' AS report_table, 'Telefones' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE "Telefones" IS NULL) AS BIGINT) AS nulls, CAST(count(*) FILTER (WHERE "Telefones" = '') AS BIGINT) AS empties, CAST(NULL AS BIGINT) AS bad_dates FROM debt_report
UNION ALL
SELECT 'debt_report' AS report_table, 'DataVencimento' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE "DataVencimento" IS NULL) AS BIGINT) AS nulls, CAST(count(*) FILTER (WHERE "DataVencimento" = '') AS BIGINT) AS empties, CAST(count(*) FILTER (WHERE "DataVencimento" IS NOT NULL AND "DataVencimento" <> '' AND CASE WHEN regexp_full_match("DataVencimento", '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime("DataVencimento", '%d/%m/%Y') AS DATE) END IS NULL) AS BIGINT) AS bad_dates FROM debt_report
UNION ALL
SELECT 'debt_report' AS report_table, 'Conceito' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE "Conceito" IS NULL) AS BIGINT) AS nulls, CAST(count(*) FILTER (WHERE "Conceito" = '') AS BIGINT) AS empties, CAST(NULL AS BIGINT) AS bad_dates FROM debt_report
UNION ALL
SELECT 'debt_report' AS report_table, 'Parcela' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE "Parcela" IS NULL) AS BIGINT) AS nulls, CAST(count(*) FILTER (WHERE "Parcela" = '') AS BIGINT) AS empties, CAST(NULL AS BIGINT) AS bad_dates FROM debt_report
UNION ALL
SELECT 'debt_report' AS report_table, 'ValorDivida' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE "ValorDivida" IS NULL) AS BIGINT) AS nulls, CAST(count(*) FILTER (WHERE "ValorDivida" = '') AS BIGINT) AS empties, CAST(NULL AS BIGINT) AS bad_dates FROM debt_report
UNION ALL
SELECT 'debt_report' AS report_table, 'Juro' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE "Juro" IS NULL) AS BIGINT) AS nulls, CAST(count(*) FILTER (WHERE "Juro" = '') AS BIGINT) AS empties, CAST(NULL AS BIGINT) AS bad_dates FROM debt_report
UNION ALL
SELECT 'debt_report' AS report_table, 'TotalDivida' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE "TotalDivida" IS NULL) AS BIGINT) AS nulls, CAST(count(*) FILTER (WHERE "TotalDivida" = '') AS BIGINT) AS empties, CAST(NULL AS BIGINT) AS bad_dates FROM debt_report
UNION ALL
SELECT 'debt_report' AS report_table, 'TipoDivida' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE "TipoDivida" IS NULL) AS BIGINT) AS nulls, CAST(count(*) FILTER (WHERE "TipoDivida" = '') AS BIGINT) AS empties, CAST(NULL AS BIGINT) AS bad_dates FROM debt_report
UNION ALL
SELECT 'debt_report' AS report_table, 'Curso' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE "Curso" IS NULL) AS BIGINT) AS nulls, CAST(count(*) FILTER (WHERE "Curso" = '') AS BIGINT) AS empties, CAST(NULL AS BIGINT) AS bad_dates FROM debt_report
UNION ALL
SELECT 'debt_report' AS report_table, 'Turma' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE "Turma" IS NULL) AS BIGINT) AS nulls, CAST(count(*) FILTER (WHERE "Turma" = '') AS BIGINT) AS empties, CAST(NULL AS BIGINT) AS bad_dates FROM debt_report
UNION ALL
SELECT 'receivable_report' AS report_table, 'CodigoAluno' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE "CodigoAluno" IS NULL) AS BIGINT) AS nulls, CAST(count(*) FILTER (WHERE "CodigoAluno" = '') AS BIGINT) AS empties, CAST(NULL AS BIGINT) AS bad_dates FROM receivable_report
UNION ALL
SELECT 'receivable_report' AS report_table, 'Nome' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE "Nome" IS NULL) AS BIGINT) AS nulls, CAST(count(*) FILTER (WHERE "Nome" = '') AS BIGINT) AS empties, CAST(NULL AS BIGINT) AS bad_dates FROM receivable_report
UNION ALL
SELECT 'receivable_report' AS report_table, 'Telefones' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE "Telefones" IS NULL) AS BIGINT) AS nulls, CAST(count(*) FILTER (WHERE "Telefones" = '') AS BIGINT) AS empties, CAST(NULL AS BIGINT) AS bad_dates FROM receivable_report
UNION ALL
SELECT 'receivable_report' AS report_table, 'DataVencimento' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE "DataVencimento" IS NULL) AS BIGINT) AS nulls, CAST(count(*) FILTER (WHERE "DataVencimento" = '') AS BIGINT) AS empties, CAST(count(*) FILTER (WHERE "DataVencimento" IS NOT NULL AND "DataVencimento" <> '' AND CASE WHEN regexp_full_match("DataVencimento", '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime("DataVencimento", '%d/%m/%Y') AS DATE) END IS NULL) AS BIGINT) AS bad_dates FROM receivable_report
UNION ALL
SELECT 'receivable_report' AS report_table, 'Conceito' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE "Conceito" IS NULL) AS BIGINT) AS nulls, CAST(count(*) FILTER (WHERE "Conceito" = '') AS BIGINT) AS empties, CAST(NULL AS BIGINT) AS bad_dates FROM receivable_report
UNION ALL
SELECT 'receivable_report' AS report_table, 'Parcela' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE "Parcela" IS NULL) AS BIGINT) AS nulls, CAST(count(*) FILTER (WHERE "Parcela" = '') AS BIGINT) AS empties, CAST(NULL AS BIGINT) AS bad_dates FROM receivable_report
UNION ALL
SELECT 'receivable_report' AS report_table, 'Saldo' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE "Saldo" IS NULL) AS BIGINT) AS nulls, CAST(count(*) FILTER (WHERE "Saldo" = '') AS BIGINT) AS empties, CAST(NULL AS BIGINT) AS bad_dates FROM receivable_report
UNION ALL
SELECT 'receivable_report' AS report_table, 'Juro' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE "Juro" IS NULL) AS BIGINT) AS nulls, CAST(count(*) FILTER (WHERE "Juro" = '') AS BIGINT) AS empties, CAST(NULL AS BIGINT) AS bad_dates FROM receivable_report
UNION ALL
SELECT 'receivable_report' AS report_table, 'Valor' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE "Valor" IS NULL) AS BIGINT) AS nulls, CAST(count(*) FILTER (WHERE "Valor" = '') AS BIGINT) AS empties, CAST(NULL AS BIGINT) AS bad_dates FROM receivable_report
UNION ALL
SELECT 'receivable_report' AS report_table, 'TipoDivida' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE "TipoDivida" IS NULL) AS BIGINT) AS nulls, CAST(count(*) FILTER (WHERE "TipoDivida" = '') AS BIGINT) AS empties, CAST(NULL AS BIGINT) AS bad_dates FROM receivable_report
UNION ALL
SELECT 'receivable_report' AS report_table, 'Curso' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE "Curso" IS NULL) AS BIGINT) AS nulls, CAST(count(*) FILTER (WHERE "Curso" = '') AS BIGINT) AS empties, CAST(NULL AS BIGINT) AS bad_dates FROM receivable_report
UNION ALL
SELECT 'receivable_report' AS report_table, 'Turma' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE "Turma" IS NULL) AS BIGINT) AS nulls, CAST(count(*) FILTER (WHERE "Turma" = '') AS BIGINT) AS empties, CAST(NULL AS BIGINT) AS bad_dates FROM receivable_report
UNION ALL
SELECT 'enrolment_report' AS report_table, 'CodigoAluno' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE "CodigoAluno" IS NULL) AS BIGINT) AS nulls, CAST(count(*) FILTER (WHERE "CodigoAluno" = '') AS BIGINT) AS empties, CAST(NULL AS BIGINT) AS bad_dates FROM enrolment_report
UNION ALL
SELECT 'enrolment_report' AS report_table, 'Matricula' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE "Matricula" IS NULL) AS BIGINT) AS nulls, CAST(count(*) FILTER (WHERE "Matricula" = '') AS BIGINT) AS empties, CAST(NULL AS BIGINT) AS bad_dates FROM enrolment_report
UNION ALL
SELECT 'enrolment_report' AS report_table, 'Nome' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE "Nome" IS NULL) AS BIGINT) AS nulls, CAST(count(*) FILTER (WHERE "Nome" = '') AS BIGINT) AS empties, CAST(NULL AS BIGINT) AS bad_dates FROM enrolment_report
UNION ALL
SELECT 'enrolment_report' AS report_table, 'Curso' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE "Curso" IS NULL) AS BIGINT) AS nulls, CAST(count(*) FILTER (WHERE "Curso" = '') AS BIGINT) AS empties, CAST(NULL AS BIGINT) AS bad_dates FROM enrolment_report
UNION ALL
SELECT 'enrolment_report' AS report_table, 'Turma' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE "Turma" IS NULL) AS BIGINT) AS nulls, CAST(count(*) FILTER (WHERE "Turma" = '') AS BIGINT) AS empties, CAST(NULL AS BIGINT) AS bad_dates FROM enrolment_report
UNION ALL
SELECT 'enrolment_report' AS report_table, 'Ciclo' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE "Ciclo" IS NULL) AS BIGINT) AS nulls, CAST(count(*) FILTER (WHERE "Ciclo" = '') AS BIGINT) AS empties, CAST(NULL AS BIGINT) AS bad_dates FROM enrolment_report
UNION ALL
SELECT 'enrolment_report' AS report_table, 'DataMatricula' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE "DataMatricula" IS NULL) AS BIGINT) AS nulls, CAST(count(*) FILTER (WHERE "DataMatricula" = '') AS BIGINT) AS empties, CAST(count(*) FILTER (WHERE "DataMatricula" IS NOT NULL AND "DataMatricula" <> '' AND CASE WHEN regexp_full_match("DataMatricula", '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime("DataMatricula", '%d/%m/%Y') AS DATE) END IS NULL) AS BIGINT) AS bad_dates FROM enrolment_report
UNION ALL
SELECT 'enrolment_report' AS report_table, 'Estado' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE "Estado" IS NULL) AS BIGINT) AS nulls, CAST(count(*) FILTER (WHERE "Estado" = '') AS BIGINT) AS empties, CAST(NULL AS BIGINT) AS bad_dates FROM enrolment_report
UNION ALL
SELECT 'enrolment_report' AS report_table, 'Telefone' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE "Telefone" IS NULL) AS BIGINT) AS nulls, CAST(count(*) FILTER (WHERE "Telefone" = '') AS BIGINT) AS empties, CAST(NULL AS BIGINT) AS bad_dates FROM enrolment_report
UNION ALL
SELECT 'enrolment_report' AS report_table, 'DataBaixa' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE "DataBaixa" IS NULL) AS BIGINT) AS nulls, CAST(count(*) FILTER (WHERE "DataBaixa" = '') AS BIGINT) AS empties, CAST(count(*) FILTER (WHERE "DataBaixa" IS NOT NULL AND "DataBaixa" <> '' AND CASE WHEN regexp_full_match("DataBaixa", '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime("DataBaixa", '%d/%m/%Y') AS DATE) END IS NULL) AS BIGINT) AS bad_dates FROM enrolment_report
UNION ALL
SELECT 'attendance_report' AS report_table, 'CodigoAluno' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE "CodigoAluno" IS NULL) AS BIGINT) AS nulls, CAST(count(*) FILTER (WHERE "CodigoAluno" = '') AS BIGINT) AS empties, CAST(NULL AS BIGINT) AS bad_dates FROM attendance_report
UNION ALL
SELECT 'attendance_report' AS report_table, 'Nome' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE "Nome" IS NULL) AS BIGINT) AS nulls, CAST(count(*) FILTER (WHERE "Nome" = '') AS BIGINT) AS empties, CAST(NULL AS BIGINT) AS bad_dates FROM attendance_report
UNION ALL
SELECT 'attendance_report' AS report_table, 'Documento' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE "Documento" IS NULL) AS BIGINT) AS nulls, CAST(count(*) FILTER (WHERE "Documento" = '') AS BIGINT) AS empties, CAST(NULL AS BIGINT) AS bad_dates FROM attendance_report
UNION ALL
SELECT 'attendance_report' AS report_table, 'Telefone' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE "Telefone" IS NULL) AS BIGINT) AS nulls, CAST(count(*) FILTER (WHERE "Telefone" = '') AS BIGINT) AS empties, CAST(NULL AS BIGINT) AS bad_dates FROM attendance_report
UNION ALL
SELECT 'attendance_report' AS report_table, 'Disciplina' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE "Disciplina" IS NULL) AS BIGINT) AS nulls, CAST(count(*) FILTER (WHERE "Disciplina" = '') AS BIGINT) AS empties, CAST(NULL AS BIGINT) AS bad_dates FROM attendance_report
UNION ALL
SELECT 'attendance_report' AS report_table, 'CodigoTurma' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE "CodigoTurma" IS NULL) AS BIGINT) AS nulls, CAST(count(*) FILTER (WHERE "CodigoTurma" = '') AS BIGINT) AS empties, CAST(NULL AS BIGINT) AS bad_dates FROM attendance_report
UNION ALL
SELECT 'attendance_report' AS report_table, 'CodigoCiclo' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE "CodigoCiclo" IS NULL) AS BIGINT) AS nulls, CAST(count(*) FILTER (WHERE "CodigoCiclo" = '') AS BIGINT) AS empties, CAST(NULL AS BIGINT) AS bad_dates FROM attendance_report
UNION ALL
SELECT 'attendance_report' AS report_table, 'NomeTurma' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE "NomeTurma" IS NULL) AS BIGINT) AS nulls, CAST(count(*) FILTER (WHERE "NomeTurma" = '') AS BIGINT) AS empties, CAST(NULL AS BIGINT) AS bad_dates FROM attendance_report
UNION ALL
SELECT 'attendance_report' AS report_table, 'DataAula' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE "DataAula" IS NULL) AS BIGINT) AS nulls, CAST(count(*) FILTER (WHERE "DataAula" = '') AS BIGINT) AS empties, CAST(count(*) FILTER (WHERE "DataAula" IS NOT NULL AND "DataAula" <> '' AND CASE WHEN regexp_full_match("DataAula", '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime("DataAula", '%d/%m/%Y') AS DATE) END IS NULL) AS BIGINT) AS bad_dates FROM attendance_report
UNION ALL
SELECT 'attendance_report' AS report_table, 'HorarioAula' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE "HorarioAula" IS NULL) AS BIGINT) AS nulls, CAST(count(*) FILTER (WHERE "HorarioAula" = '') AS BIGINT) AS empties, CAST(NULL AS BIGINT) AS bad_dates FROM attendance_report
UNION ALL
SELECT 'attendance_report' AS report_table, 'SalaAula' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE "SalaAula" IS NULL) AS BIGINT) AS nulls, CAST(count(*) FILTER (WHERE "SalaAula" = '') AS BIGINT) AS empties, CAST(NULL AS BIGINT) AS bad_dates FROM attendance_report
UNION ALL
SELECT 'attendance_report' AS report_table, 'Professor' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE "Professor" IS NULL) AS BIGINT) AS nulls, CAST(count(*) FILTER (WHERE "Professor" = '') AS BIGINT) AS empties, CAST(NULL AS BIGINT) AS bad_dates FROM attendance_report
UNION ALL
SELECT 'attendance_report' AS report_table, 'Presente' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE "Presente" IS NULL) AS BIGINT) AS nulls, CAST(count(*) FILTER (WHERE "Presente" = '') AS BIGINT) AS empties, CAST(NULL AS BIGINT) AS bad_dates FROM attendance_report
