-- Marks per branch, shift and status.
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
)
SELECT Unidade, Turno, Presente, CAST(count(*) AS BIGINT) AS marks,
       CAST(count(DISTINCT CodigoAluno) AS BIGINT) AS students,
       CAST(count(DISTINCT (NomeTurma, DataAula, HorarioAula)) AS BIGINT) AS lessons
FROM a GROUP BY 1, 2, 3
