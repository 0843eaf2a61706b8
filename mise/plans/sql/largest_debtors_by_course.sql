-- The ten largest debts of each course in each branch.
WITH debts AS (
    SELECT branch_label AS Unidade, Curso, CodigoAluno, CAST(sum(CAST(ValorDivida AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS amount,
           count(*) AS charges, min(CASE WHEN regexp_full_match(DataVencimento, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(DataVencimento, '%d/%m/%Y') AS DATE) END) AS oldest_due
    FROM debt_report JOIN branches USING (branch_code) WHERE Conceito IS DISTINCT FROM 'Juro' GROUP BY ALL
)
SELECT Unidade, Curso, row_number() OVER (PARTITION BY Unidade, Curso ORDER BY amount DESC, CodigoAluno) AS rank,
       CodigoAluno, amount, charges, oldest_due
FROM debts WHERE amount > 0 QUALIFY rank <= 10
