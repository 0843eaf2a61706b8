-- Overdue amount, instalments and earliest due date per student.
WITH d AS (
    SELECT b.branch_label AS Unidade, r.CodigoAluno, r.Parcela,
           CAST(r.ValorDivida AS DECIMAL(18,2)) AS ValorDivida,
           CASE WHEN regexp_full_match(r.DataVencimento, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                THEN CAST(try_strptime(r.DataVencimento, '%d/%m/%Y') AS DATE) END AS DataVencimento
    FROM debt_report r LEFT JOIN branches b ON b.branch_code = r.branch_code
    WHERE r.Conceito IS DISTINCT FROM 'Juro'
)
SELECT Unidade, CodigoAluno,
       CAST(coalesce(sum(ValorDivida), 0) AS DECIMAL(18,2)) AS Valor_Vencido,
       CAST(count(Parcela) AS BIGINT) AS Qt_Parcelas_Vencidas,
       min(DataVencimento) AS Data_Primeiro_Vencimento
FROM d WHERE Unidade IS NOT NULL AND CodigoAluno IS NOT NULL
GROUP BY 1, 2
