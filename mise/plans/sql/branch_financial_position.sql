-- Per branch totals of paid, overdue and upcoming money over the per-student summaries.
WITH ps AS (
    WITH first_line AS (
        SELECT * FROM (
            SELECT branch_code, CodigoCobranca, CodigoAluno, Data,
                   row_number() OVER (PARTITION BY branch_code, CodigoCobranca ORDER BY src_file, src_pos) AS rn
            FROM payment_detail
        ) WHERE rn = 1
    ),
    p AS (
        SELECT b.branch_label AS Unidade, f.CodigoAluno, l.CodigoCobranca, l.Estado,
               CAST(l.Valor AS DECIMAL(18,2)) AS Valor,
               CASE WHEN regexp_full_match(f.Data, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                    THEN CAST(try_strptime(f.Data, '%d/%m/%Y') AS DATE) END AS DataPagamento
        FROM payment_ledger l
        LEFT JOIN branches b ON b.branch_code = l.branch_code
        LEFT JOIN first_line f
          ON f.branch_code = l.branch_code AND f.CodigoCobranca IS NOT DISTINCT FROM l.CodigoCobranca
    )
    SELECT Unidade, CodigoAluno,
           CAST(coalesce(sum(Valor), 0) AS DECIMAL(18,2)) AS Valor_Pago,
           CAST(count(CodigoCobranca) AS BIGINT) AS Qt_Pagamentos,
           max(DataPagamento) AS Data_Ultimo_Pago
    FROM p
    WHERE Estado = 'confirmado' AND Unidade IS NOT NULL AND CodigoAluno IS NOT NULL
    GROUP BY 1, 2
),
os_ AS (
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
),
us AS (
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
),
allrows AS (
    SELECT Unidade, CodigoAluno, Valor_Pago AS paid, NULL::DECIMAL(18,2) AS overdue, NULL::DECIMAL(18,2) AS upcoming, 0 AS owes FROM ps
    UNION ALL SELECT Unidade, CodigoAluno, NULL, Valor_Vencido, NULL, 1 FROM os_
    UNION ALL SELECT Unidade, CodigoAluno, NULL, NULL, Valor_a_Pagar, 0 FROM us
)
SELECT Unidade,
       CAST(coalesce(sum(paid), 0) AS DECIMAL(18,2)) AS paid,
       CAST(coalesce(sum(overdue), 0) AS DECIMAL(18,2)) AS overdue,
       CAST(coalesce(sum(upcoming), 0) AS DECIMAL(18,2)) AS upcoming,
       CAST(count(DISTINCT CodigoAluno) AS BIGINT) AS students,
       CAST(sum(owes) AS BIGINT) AS students_overdue
FROM allrows GROUP BY 1
