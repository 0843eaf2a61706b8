-- All-time kitchen absent, excused and present counts per student and class.
SELECT b.branch_label AS Unidade, r.CodigoAluno, r.NomeTurma,
       CAST(count(*) FILTER (WHERE r.Presente = 'Ausente') AS BIGINT) AS Ausente,
       CAST(count(*) FILTER (WHERE r.Presente = 'Justificado') AS BIGINT) AS Justificado,
       CAST(count(*) FILTER (WHERE r.Presente = 'Presente') AS BIGINT) AS Presente
FROM attendance_report r LEFT JOIN branches b ON b.branch_code = r.branch_code
WHERE contains(r.SalaAula, 'Cozinha') AND r.Presente IS NOT NULL
  AND b.branch_label IS NOT NULL AND r.CodigoAluno IS NOT NULL AND r.NomeTurma IS NOT NULL
GROUP BY 1, 2, 3
