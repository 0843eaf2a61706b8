-- Charges due after the latest overdue date, per student; the typical
-- instalment is the most frequent amount, the smallest among ties.
WITH d AS (
    SELECT CASE WHEN regexp_full_match(DataVencimento, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                THEN CAST(try_strptime(DataVencimento, '%d/%m/%Y') AS DATE) END AS DataVencimento
    FROM debt_report WHERE Conceito IS DISTINCT FROM 'Juro'
),
r AS (
    SELECT b.branch_label AS Unidade, x.CodigoAluno,
           CAST(x.Saldo AS DECIMAL(18,2)) AS Saldo, CAST(x.Parcela AS INTEGER) AS Parcela,
           CASE WHEN regexp_full_match(x.DataVencimento, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                THEN CAST(try_strptime(x.DataVencimento, '%d/%m/%Y') AS DATE) END AS DataVencimento
    FROM receivable_report x LEFT JOIN branches b ON b.branch_code = x.branch_code
    WHERE x.Conceito IS DISTINCT FROM 'Juro'
),
u AS (
    SELECT * FROM r
    WHERE DataVencimento > (SELECT max(DataVencimento) FROM d)
      AND Unidade IS NOT NULL AND CodigoAluno IS NOT NULL
),
modes AS (
    SELECT Unidade, CodigoAluno, Saldo FROM (
        SELECT Unidade, CodigoAluno, Saldo,
               row_number() OVER (PARTITION BY Unidade, CodigoAluno ORDER BY count(*) DESC, Saldo ASC) AS rn
        FROM u WHERE Saldo IS NOT NULL GROUP BY 1, 2, 3
    ) WHERE rn = 1
),
g AS (
    SELECT Unidade, CodigoAluno,
           CAST(coalesce(sum(Saldo), 0) AS DECIMAL(18,2)) AS Valor_a_Pagar,
           CAST(count(Parcela) AS BIGINT) AS Qt_Parcelas_A_Vencer,
           max(Parcela) AS Qt_Total_Parcelas,
           min(DataVencimento) AS Data_Proximo_Vencimento
    FROM u GROUP BY 1, 2
)
SELECT g.Unidade, g.CodigoAluno, g.Valor_a_Pagar, modes.Saldo AS Parcela_Contrato,
       g.Qt_Parcelas_A_Vencer, g.Qt_Total_Parcelas, g.Data_Proximo_Vencimento
FROM g LEFT JOIN modes ON modes.Unidade = g.Unidade AND modes.CodigoAluno = g.CodigoAluno
