-- Students marked in a class they have no enrolment for.
WITH a AS (
    SELECT r.CodigoAluno, r.Nome, r.Documento, r.Telefone, r.Disciplina, r.CodigoTurma,
           r.CodigoCiclo, r.NomeTurma,
           CASE WHEN regexp_full_match(r.DataAula, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                THEN CAST(try_strptime(r.DataAula, '%d/%m/%Y') AS DATE) END AS DataAula,
           r.HorarioAula, r.SalaAula, r.Professor, r.Presente,
           CASE WHEN r.HorarioAula IS NULL THEN NULL
                WHEN NOT regexp_matches(r.HorarioAula, '^[0-9]{2}') THEN error('malformed lesson time')
                WHEN CAST(substr(r.HorarioAula, 1, 2) AS INTEGER) < 12 THEN 'Manha'
                WHEN CAST(substr(r.HorarioAula, 1, 2) AS INTEGER) < 18 THEN 'Tarde'
                ELSE 'Noite' END AS Turno,
           b.branch_label AS Unidade
    FROM attendance_report r LEFT JOIN branches b ON b.branch_code = r.branch_code
),
e AS (
    SELECT r.CodigoAluno, r.Matricula, r.Nome, r.Curso, r.Turma, r.Ciclo,
           CASE WHEN regexp_full_match(r.DataMatricula, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                THEN CAST(try_strptime(r.DataMatricula, '%d/%m/%Y') AS DATE) END AS DataMatricula,
           r.Estado, r.Telefone,
           CASE WHEN regexp_full_match(r.DataBaixa, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                THEN CAST(try_strptime(r.DataBaixa, '%d/%m/%Y') AS DATE) END AS DataBaixa,
           b.branch_label AS Unidade
    FROM enrolment_report r LEFT JOIN branches b ON b.branch_code = r.branch_code
)
SELECT a.Unidade, a.CodigoAluno, a.NomeTurma, CAST(count(*) AS BIGINT) AS marks,
       min(a.DataAula) AS first_lesson, max(a.DataAula) AS last_lesson,
       EXISTS (SELECT 1 FROM e WHERE e.Unidade = a.Unidade AND e.CodigoAluno = a.CodigoAluno) AS known_student
FROM a
WHERE a.NomeTurma IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM e WHERE e.Unidade = a.Unidade AND e.CodigoAluno = a.CodigoAluno AND e.Turma = a.NomeTurma)
GROUP BY 1, 2, 3
