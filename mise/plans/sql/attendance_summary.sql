-- frequencia_sum: kitchen attendance per student and class, as three
-- aggregations (last presence, totals, last 31 days) joined on the key.
WITH a AS (
    SELECT r.CodigoAluno, r.NomeTurma, r.SalaAula, r.Presente, b.branch_label AS Unidade,
           CASE WHEN regexp_full_match(r.DataAula, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                THEN CAST(try_strptime(r.DataAula, '%d/%m/%Y') AS DATE) END AS DataAula
    FROM attendance_report r LEFT JOIN branches b ON b.branch_code = r.branch_code
),
anchor AS (SELECT max(DataAula) AS A FROM a),
k AS (
    SELECT * FROM a
    WHERE contains(SalaAula, 'Cozinha') AND Presente IS NOT NULL
      AND Unidade IS NOT NULL AND CodigoAluno IS NOT NULL AND NomeTurma IS NOT NULL
),
lp AS (
    SELECT Unidade, CodigoAluno, NomeTurma, max(DataAula) AS UltimaPresenca,
           (SELECT A FROM anchor) AS UltimaFreqLancada
    FROM k WHERE contains(Presente, 'Presente') GROUP BY 1, 2, 3
),
tot AS (
    SELECT Unidade, CodigoAluno, NomeTurma,
           CAST(count(*) FILTER (WHERE Presente = 'Ausente') AS BIGINT) AS Ausente,
           CAST(count(*) FILTER (WHERE Presente = 'Justificado') AS BIGINT) AS Justificado,
           CAST(count(*) FILTER (WHERE Presente = 'Presente') AS BIGINT) AS Presente
    FROM k GROUP BY 1, 2, 3
),
r30 AS (
    SELECT Unidade, CodigoAluno, NomeTurma,
           CAST(count(*) FILTER (WHERE Presente = 'Ausente') AS BIGINT) AS Ausente_30,
           CAST(count(*) FILTER (WHERE Presente = 'Justificado') AS BIGINT) AS Jutif_30,
           CAST(count(*) FILTER (WHERE Presente = 'Presente') AS BIGINT) AS Presente_30
    FROM k WHERE DataAula >= (SELECT A FROM anchor) - 30 GROUP BY 1, 2, 3
)
SELECT tot.Unidade, tot.CodigoAluno, tot.NomeTurma, lp.UltimaPresenca, lp.UltimaFreqLancada,
       tot.Ausente, tot.Justificado, tot.Presente, r30.Ausente_30, r30.Jutif_30, r30.Presente_30
FROM tot
LEFT JOIN lp ON lp.Unidade = tot.Unidade AND lp.CodigoAluno = tot.CodigoAluno AND lp.NomeTurma = tot.NomeTurma
LEFT JOIN r30 ON r30.Unidade = tot.Unidade AND r30.CodigoAluno = tot.CodigoAluno AND r30.NomeTurma = tot.NomeTurma
