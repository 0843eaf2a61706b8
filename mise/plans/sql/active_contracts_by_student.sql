-- Enabled enrolments in the long professional courses, per student.
SELECT b.branch_label AS Unidade, r.CodigoAluno, CAST(count(r.Matricula) AS BIGINT) AS Contratos_ativos
FROM enrolment_report r LEFT JOIN branches b ON b.branch_code = r.branch_code
WHERE regexp_matches(r.Estado, '^hab', 'i')
  AND regexp_matches(r.Curso, '(gastronomia|cozinheiro|confeitaria.pro)', 'i')
  AND b.branch_label IS NOT NULL AND r.CodigoAluno IS NOT NULL
GROUP BY 1, 2
