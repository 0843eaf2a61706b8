-- Receipts expected per branch and due month after the latest overdue date.
WITH d AS (
    SELECT r.CodigoAluno, r.Nome, r.Email, r.Telefones,
           CASE WHEN regexp_full_match(r.DataVencimento, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                THEN CAST(try_strptime(r.DataVencimento, '%d/%m/%Y') AS DATE) END AS DataVencimento,
           r.Conceito, r.Parcela, r.ValorDivida, r.Juro, r.TotalDivida, r.TipoDivida, r.Curso, r.Turma,
           b.branch_label AS Unidade
    FROM debt_report r LEFT JOIN branches b ON b.branch_code = r.branch_code
    WHERE r.Conceito IS DISTINCT FROM 'Juro'
),
r AS (
    SELECT r.CodigoAluno, r.Nome, r.Telefones,
           CASE WHEN regexp_full_match(r.DataVencimento, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                THEN CAST(try_strptime(r.DataVencimento, '%d/%m/%Y') AS DATE) END AS DataVencimento,
           r.Conceito, r.Parcela, r.Saldo, r.Juro, r.Valor, r.TipoDivida, r.Curso, r.Turma,
           b.branch_label AS Unidade
    FROM receivable_report r LEFT JOIN branches b ON b.branch_code = r.branch_code
    WHERE r.Conceito IS DISTINCT FROM 'Juro'
)
SELECT Unidade, CAST(year(DataVencimento) AS INTEGER) AS year, CAST(month(DataVencimento) AS INTEGER) AS month,
       CAST(coalesce(sum(CAST(Saldo AS DECIMAL(18,2))), 0) AS DECIMAL(18,2)) AS expected,
       CAST(count(*) AS BIGINT) AS charges, CAST(count(DISTINCT CodigoAluno) AS BIGINT) AS students
FROM r WHERE DataVencimento > (SELECT max(DataVencimento) FROM d)
GROUP BY 1, 2, 3
