-- Credits and charges as stretches of each student's running sums; where two overlap,
-- the credit pays that much of the charge.
WITH booked AS (
    SELECT * FROM payment_ledger WHERE CodigoCobranca IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY branch_code, CodigoCobranca ORDER BY src_file, src_pos) = 1
),
lines AS (
    SELECT branch_code, CodigoCobranca, CodigoAluno, Data FROM payment_detail WHERE CodigoCobranca IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY branch_code, CodigoCobranca ORDER BY src_file, src_pos) = 1
),
credits AS (
    SELECT branch_label AS Unidade, CodigoAluno, CodigoCobranca, CAST(Saldo AS DECIMAL(18,2)) AS amount,
           sum(CAST(Saldo AS DECIMAL(18,2))) OVER (PARTITION BY branch_label, CodigoAluno
               ORDER BY CASE WHEN regexp_full_match(DataPagamento, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(DataPagamento, '%d/%m/%Y') AS DATE) END NULLS LAST, CodigoCobranca) AS upto
    FROM booked JOIN lines USING (branch_code, CodigoCobranca) LEFT JOIN branches USING (branch_code)
    WHERE Estado = 'confirmado' AND CodigoAluno IS NOT NULL AND CAST(Saldo AS DECIMAL(18,2)) > 0
),
owed AS (
    SELECT * FROM debt_report WHERE Conceito IS DISTINCT FROM 'Juro' AND CAST(ValorDivida AS DECIMAL(18,2)) > 0
    QUALIFY row_number() OVER (PARTITION BY branch_code, CodigoAluno, Nome, Email, Telefones, DataVencimento, Conceito,
        Parcela, ValorDivida, Juro, TotalDivida, TipoDivida, Curso, Turma ORDER BY src_file, src_pos) = 1
),
charges AS (
    SELECT branch_label AS Unidade, CodigoAluno, src_file, src_pos, CASE WHEN regexp_full_match(DataVencimento, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(DataVencimento, '%d/%m/%Y') AS DATE) END AS due,
           CAST(ValorDivida AS DECIMAL(18,2)) AS amount,
           sum(CAST(ValorDivida AS DECIMAL(18,2))) OVER (PARTITION BY branch_label, CodigoAluno
               ORDER BY CASE WHEN regexp_full_match(DataVencimento, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(DataVencimento, '%d/%m/%Y') AS DATE) END NULLS LAST, src_file, src_pos) AS upto
    FROM owed LEFT JOIN branches USING (branch_code)
)
SELECT c.Unidade, c.CodigoAluno, c.CodigoCobranca, d.src_file, d.src_pos, d.due AS DataVencimento,
       CAST(least(c.upto, d.upto) - greatest(c.upto - c.amount, d.upto - d.amount) AS DECIMAL(18,2)) AS amount
FROM credits c JOIN charges d ON c.Unidade IS NOT DISTINCT FROM d.Unidade AND c.CodigoAluno = d.CodigoAluno
WHERE least(c.upto, d.upto) > greatest(c.upto - c.amount, d.upto - d.amount)
