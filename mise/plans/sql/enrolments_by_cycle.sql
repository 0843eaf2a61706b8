-- Enrolments per branch, course and cycle, enabled against other states.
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
SELECT Unidade, Curso, Ciclo, CAST(count(*) AS BIGINT) AS enrolments,
       CAST(count(*) FILTER (WHERE regexp_matches(Estado, '^hab', 'i')) AS BIGINT) AS enabled,
       CAST(count(*) - count(*) FILTER (WHERE regexp_matches(Estado, '^hab', 'i')) AS BIGINT) AS other,
       CAST(count(DataBaixa) AS BIGINT) AS withdrawn_dated, CAST(count(DISTINCT CodigoAluno) AS BIGINT) AS students
FROM e GROUP BY 1, 2, 3
