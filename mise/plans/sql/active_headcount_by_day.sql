-- Running headcount per branch and course from the daily enrolment flow.
WITH f AS (
    WITH e AS (
        SELECT r.Matricula, r.Curso, b.branch_label AS Unidade,
               CASE WHEN regexp_full_match(r.DataMatricula, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                    THEN CAST(try_strptime(r.DataMatricula, '%d/%m/%Y') AS DATE) END AS DataMatricula,
               CASE WHEN regexp_full_match(r.DataBaixa, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                    THEN CAST(try_strptime(r.DataBaixa, '%d/%m/%Y') AS DATE) END AS DataBaixa
        FROM enrolment_report r LEFT JOIN branches b ON b.branch_code = r.branch_code
    ),
    m AS (
        SELECT DataMatricula AS Data, Unidade, Curso, CAST(count(Matricula) AS BIGINT) AS Matriculas
        FROM e WHERE DataMatricula IS NOT NULL AND Unidade IS NOT NULL AND Curso IS NOT NULL
        GROUP BY 1, 2, 3
    ),
    w AS (
        SELECT DataBaixa AS Data, Unidade, Curso, CAST(count(Matricula) AS BIGINT) AS Baixas
        FROM e WHERE DataBaixa IS NOT NULL AND Unidade IS NOT NULL AND Curso IS NOT NULL
        GROUP BY 1, 2, 3
    )
    SELECT m.Data, m.Unidade, m.Curso, m.Matriculas,
           CAST(coalesce(w.Baixas, 0) AS BIGINT) AS Baixas,
           CAST(m.Matriculas - coalesce(w.Baixas, 0) AS BIGINT) AS AlunosAtivos
    FROM m LEFT JOIN w ON w.Data = m.Data AND w.Unidade = m.Unidade AND w.Curso = m.Curso
    WHERE m.Matriculas > 0
)
SELECT Data, Unidade, Curso, AlunosAtivos,
       CAST(sum(AlunosAtivos) OVER (PARTITION BY Unidade, Curso ORDER BY Data ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS headcount
FROM f
