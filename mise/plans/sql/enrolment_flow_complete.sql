-- Daily enrolments and withdrawals per branch and course, every day with either.
WITH e AS (
    SELECT r.CodigoAluno, r.Matricula, r.Nome, r.Curso, r.Turma, r.Ciclo,
           CASE WHEN regexp_full_match(r.DataMatricula, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                THEN CAST(try_strptime(r.DataMatricula, '%d/%m/%Y') AS DATE) END AS DataMatricula,
           r.Estado, r.Telefone,
           CASE WHEN regexp_full_match(r.DataBaixa, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                THEN CAST(try_strptime(r.DataBaixa, '%d/%m/%Y') AS DATE) END AS DataBaixa,
           b.branch_label AS Unidade
    FROM enrolment_report r LEFT JOIN branches b ON b.branch_code = r.branch_code
),
m AS (SELECT DataMatricula AS Data, Unidade, Curso, count(Matricula) AS n FROM e
      WHERE DataMatricula IS NOT NULL AND Unidade IS NOT NULL AND Curso IS NOT NULL GROUP BY 1, 2, 3),
w AS (SELECT DataBaixa AS Data, Unidade, Curso, count(Matricula) AS n FROM e
      WHERE DataBaixa IS NOT NULL AND Unidade IS NOT NULL AND Curso IS NOT NULL GROUP BY 1, 2, 3)
SELECT Data, Unidade, Curso, CAST(coalesce(m.n, 0) AS BIGINT) AS Matriculas, CAST(coalesce(w.n, 0) AS BIGINT) AS Baixas,
       CAST(coalesce(m.n, 0) - coalesce(w.n, 0) AS BIGINT) AS net
FROM m FULL JOIN w USING (Data, Unidade, Curso)
WHERE coalesce(m.n, 0) > 0 OR coalesce(w.n, 0) > 0
