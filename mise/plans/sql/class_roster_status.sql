-- Per class, enrolled students with state and kitchen attendance totals.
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
t AS (
    SELECT b.branch_label AS Unidade, r.CodigoAluno, r.NomeTurma,
           CAST(count(*) FILTER (WHERE r.Presente = 'Ausente') AS BIGINT) AS Ausente,
           CAST(count(*) FILTER (WHERE r.Presente = 'Justificado') AS BIGINT) AS Justificado,
           CAST(count(*) FILTER (WHERE r.Presente = 'Presente') AS BIGINT) AS Presente
    FROM attendance_report r LEFT JOIN branches b ON b.branch_code = r.branch_code
    WHERE contains(r.SalaAula, 'Cozinha') AND r.Presente IS NOT NULL
      AND b.branch_label IS NOT NULL AND r.CodigoAluno IS NOT NULL AND r.NomeTurma IS NOT NULL
    GROUP BY 1, 2, 3
),
r AS (SELECT Unidade, Turma, CodigoAluno,
             coalesce(bool_or(regexp_matches(Estado, '^hab', 'i')), false) AS enabled,
             CAST(count(*) AS BIGINT) AS enrolments
      FROM e WHERE Turma IS NOT NULL GROUP BY 1, 2, 3)
SELECT r.Unidade, r.Turma, r.CodigoAluno, r.enabled, r.enrolments, t.Ausente, t.Justificado, t.Presente
FROM r LEFT JOIN t ON t.Unidade = r.Unidade AND t.CodigoAluno = r.CodigoAluno AND t.NomeTurma = r.Turma
