-- Last kitchen presence per student and class, and the latest lesson anywhere.
WITH a AS (
    SELECT r.CodigoAluno, r.NomeTurma, r.SalaAula, r.Presente, b.branch_label AS Unidade,
           CASE WHEN regexp_full_match(r.DataAula, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                THEN CAST(try_strptime(r.DataAula, '%d/%m/%Y') AS DATE) END AS DataAula
    FROM attendance_report r LEFT JOIN branches b ON b.branch_code = r.branch_code
)
SELECT Unidade, CodigoAluno, NomeTurma, max(DataAula) AS UltimaPresenca,
       (SELECT max(DataAula) FROM a) AS UltimaFreqLancada
FROM a
WHERE contains(SalaAula, 'Cozinha') AND contains(Presente, 'Presente')
  AND Unidade IS NOT NULL AND CodigoAluno IS NOT NULL AND NomeTurma IS NOT NULL
GROUP BY 1, 2, 3
