-- Two enrolments of a student overlap when each starts before the other ends.
WITH runs AS (
    SELECT branch_label AS Unidade, CodigoAluno, Matricula, Curso, CASE WHEN regexp_full_match(DataMatricula, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(DataMatricula, '%d/%m/%Y') AS DATE) END AS s, CASE WHEN regexp_full_match(DataBaixa, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(DataBaixa, '%d/%m/%Y') AS DATE) END AS e
    FROM enrolment_report LEFT JOIN branches USING (branch_code)
    QUALIFY row_number() OVER (PARTITION BY branch_code, Matricula ORDER BY src_file, src_pos) = 1
)
SELECT a.Unidade, a.CodigoAluno, a.Matricula AS Matricula_1, a.Curso AS Curso_1, b.Matricula AS Matricula_2, b.Curso AS Curso_2,
       greatest(a.s, b.s) AS overlap_from, least(a.e, b.e) AS overlap_to,
       CAST(least(a.e, b.e) - greatest(a.s, b.s) AS INTEGER) AS days
FROM runs a JOIN runs b ON a.Unidade IS NOT DISTINCT FROM b.Unidade AND a.CodigoAluno = b.CodigoAluno
WHERE (a.s < b.s OR a.s = b.s AND a.Matricula < b.Matricula)
  AND coalesce(a.s < a.e, true) AND coalesce(b.s < b.e, true)
  AND coalesce(greatest(a.s, b.s) < least(a.e, b.e), true)
