-- Withdrawals per branch, course and month with mean days enrolled.
WITH e AS (
    SELECT r.CodigoAluno, r.Matricula, r.Nome, r.Curso, r.Turma, r.Ciclo,
           CASE WHEN regexp_full_match(r.DataMatricula, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                THEN CAST(try_strptime(r.DataMatricula, '%d/%m/%Y') AS DATE) END AS DataMatricula,
           r.Estado, r.Telefone,
           CASE WHEN regexp_full_match(r.DataBaixa, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                THEN CAST(try_strptime(r.DataBaixa, '%d/%m/%Y') AS DATE) END AS DataBaixa,
           b.branch_label AS Unidade
    FROM enrolment_report r LEFT JOIN branches b ON b.branch_code = r.branch_code
)
SELECT Unidade, Curso, CAST(year(DataBaixa) AS INTEGER) AS year, CAST(month(DataBaixa) AS INTEGER) AS month,
       CAST(count(*) AS BIGINT) AS withdrawals, CAST(count(DISTINCT CodigoAluno) AS BIGINT) AS students,
       avg(date_diff('day', DataMatricula, DataBaixa)) AS mean_days_enrolled
FROM e WHERE DataBaixa IS NOT NULL GROUP BY 1, 2, 3, 4
