-- Students with more than one spelling of their name across enrolments.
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
SELECT Unidade, CodigoAluno, CAST(count(DISTINCT Nome) AS BIGINT) AS spellings, list_sort(list_distinct(list(Nome))) AS names
FROM e WHERE Nome IS NOT NULL AND Unidade IS NOT NULL AND CodigoAluno IS NOT NULL
GROUP BY 1, 2 HAVING count(DISTINCT Nome) >= 2
