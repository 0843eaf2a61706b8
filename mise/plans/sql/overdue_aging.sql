-- Overdue charges per branch by days before the latest overdue date.
WITH d AS (
    SELECT r.CodigoAluno, r.Nome, r.Email, r.Telefones,
           CASE WHEN regexp_full_match(r.DataVencimento, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                THEN CAST(try_strptime(r.DataVencimento, '%d/%m/%Y') AS DATE) END AS DataVencimento,
           r.Conceito, r.Parcela, r.ValorDivida, r.Juro, r.TotalDivida, r.TipoDivida, r.Curso, r.Turma,
           b.branch_label AS Unidade
    FROM debt_report r LEFT JOIN branches b ON b.branch_code = r.branch_code
    WHERE r.Conceito IS DISTINCT FROM 'Juro'
),
k AS (SELECT max(DataVencimento) AS cutoff FROM d),
aged AS (
    SELECT d.Unidade, d.CodigoAluno, CAST(d.ValorDivida AS DECIMAL(18,2)) AS v,
           CASE WHEN d.DataVencimento IS NULL THEN 'sem data'
                WHEN date_diff('day', d.DataVencimento, k.cutoff) BETWEEN 0 AND 30 THEN '0-30'
                WHEN date_diff('day', d.DataVencimento, k.cutoff) BETWEEN 31 AND 60 THEN '31-60'
                WHEN date_diff('day', d.DataVencimento, k.cutoff) BETWEEN 61 AND 90 THEN '61-90'
                WHEN date_diff('day', d.DataVencimento, k.cutoff) BETWEEN 91 AND 180 THEN '91-180'
                ELSE '181+' END AS bucket
    FROM d, k
)
SELECT Unidade, bucket, CAST(count(*) AS BIGINT) AS charges, CAST(coalesce(sum(v), 0) AS DECIMAL(18,2)) AS amount,
       CAST(count(DISTINCT CodigoAluno) AS BIGINT) AS students
FROM aged GROUP BY 1, 2
