-- Interest lines of the debt and receivable reports, per branch.
WITH lines AS (
    SELECT branch_code, CodigoAluno, 'debts' AS source, CAST(ValorDivida AS DECIMAL(18,2)) AS v
    FROM debt_report WHERE Conceito = 'Juro'
    UNION ALL
    SELECT branch_code, CodigoAluno, 'receivables' AS source, CAST(Saldo AS DECIMAL(18,2)) AS v
    FROM receivable_report WHERE Conceito = 'Juro'
)
SELECT b.branch_label AS Unidade, source, CAST(count(*) AS BIGINT) AS lines,
       CAST(coalesce(sum(v), 0) AS DECIMAL(18,2)) AS amount,
       CAST(count(DISTINCT CodigoAluno) AS BIGINT) AS students
FROM lines LEFT JOIN branches b ON b.branch_code = lines.branch_code
GROUP BY 1, 2
