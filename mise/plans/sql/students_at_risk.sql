-- Active-contract students without a kitchen presence in the latest 31 days.
WITH c AS (
    SELECT b.branch_label AS Unidade, r.CodigoAluno, CAST(count(r.Matricula) AS BIGINT) AS Contratos_ativos
    FROM enrolment_report r LEFT JOIN branches b ON b.branch_code = r.branch_code
    WHERE regexp_matches(r.Estado, '^hab', 'i')
      AND regexp_matches(r.Curso, '(gastronomia|cozinheiro|confeitaria.pro)', 'i')
      AND b.branch_label IS NOT NULL AND r.CodigoAluno IS NOT NULL
    GROUP BY 1, 2
),
a AS (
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
p AS (SELECT Unidade, CodigoAluno, max(DataAula) AS last_presence,
             bool_or(DataAula >= (SELECT max(DataAula) FROM a) - 30) AS recent
      FROM a WHERE contains(SalaAula, 'Cozinha') AND contains(Presente, 'Presente') GROUP BY 1, 2)
SELECT c.Unidade, c.CodigoAluno, c.Contratos_ativos, p.last_presence
FROM c LEFT JOIN p ON p.Unidade = c.Unidade AND p.CodigoAluno = c.CodigoAluno
WHERE NOT coalesce(p.recent, false)
