-- Kitchen counts per student and class over the 31 days ending at the latest lesson.
WITH a AS (
    SELECT r.CodigoAluno, r.NomeTurma, r.SalaAula, r.Presente, b.branch_label AS Unidade,
           CASE WHEN regexp_full_match(r.DataAula, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                THEN CAST(try_strptime(r.DataAula, '%d/%m/%Y') AS DATE) END AS DataAula
    FROM attendance_report r LEFT JOIN branches b ON b.branch_code = r.branch_code
)
SELECT Unidade, CodigoAluno, NomeTurma,
       CAST(count(*) FILTER (WHERE Presente = 'Ausente') AS BIGINT) AS Ausente_30,
       CAST(count(*) FILTER (WHERE Presente = 'Justificado') AS BIGINT) AS Jutif_30,
       CAST(count(*) FILTER (WHERE Presente = 'Presente') AS BIGINT) AS Presente_30
FROM a
WHERE DataAula >= (SELECT max(DataAula) FROM a) - 30
  AND contains(SalaAula, 'Cozinha') AND Presente IS NOT NULL
  AND Unidade IS NOT NULL AND CodigoAluno IS NOT NULL AND NomeTurma IS NOT NULL
GROUP BY 1, 2, 3
