-- Longest and current run of consecutive kitchen absences per student and class.
WITH raw AS (
    SELECT DISTINCT CodigoAluno, Nome, Documento, Telefone, Disciplina, CodigoTurma, CodigoCiclo, NomeTurma,
           DataAula, HorarioAula, SalaAula, Professor, Presente, branch_code
    FROM attendance_report
),
a AS (
    SELECT b.branch_label AS Unidade, r.CodigoAluno, r.NomeTurma, r.HorarioAula, r.Presente, r.SalaAula,
           CASE WHEN regexp_full_match(r.DataAula, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(r.DataAula, '%d/%m/%Y') AS DATE) END AS DataAula
    FROM raw r LEFT JOIN branches b ON b.branch_code = r.branch_code
),
k AS (
    SELECT *, coalesce(Presente = 'Ausente', false) AS absent,
           row_number() OVER (PARTITION BY Unidade, CodigoAluno, NomeTurma
                              ORDER BY DataAula ASC NULLS FIRST, HorarioAula ASC NULLS FIRST, Presente ASC NULLS FIRST) AS pos
    FROM a
    WHERE Unidade IS NOT NULL AND CodigoAluno IS NOT NULL AND NomeTurma IS NOT NULL AND DataAula IS NOT NULL
      AND contains(SalaAula, 'Cozinha')
),
runs AS (
    SELECT Unidade, CodigoAluno, NomeTurma, pos - row_number() OVER (PARTITION BY Unidade, CodigoAluno, NomeTurma ORDER BY pos) AS grp,
           pos
    FROM k WHERE absent
),
rl AS (SELECT Unidade, CodigoAluno, NomeTurma, grp, count(*) AS len, max(pos) AS last_pos FROM runs GROUP BY 1, 2, 3, 4),
per AS (SELECT Unidade, CodigoAluno, NomeTurma, count(*) AS lessons, max(pos) AS last_pos FROM k GROUP BY 1, 2, 3)
SELECT per.Unidade, per.CodigoAluno, per.NomeTurma, CAST(per.lessons AS BIGINT) AS lessons,
       CAST(coalesce((SELECT max(len) FROM rl WHERE rl.Unidade = per.Unidade AND rl.CodigoAluno = per.CodigoAluno AND rl.NomeTurma = per.NomeTurma), 0) AS BIGINT) AS longest_run,
       CAST(coalesce((SELECT max(len) FROM rl WHERE rl.Unidade = per.Unidade AND rl.CodigoAluno = per.CodigoAluno AND rl.NomeTurma = per.NomeTurma AND rl.last_pos = per.last_pos), 0) AS BIGINT) AS current_run
FROM per
