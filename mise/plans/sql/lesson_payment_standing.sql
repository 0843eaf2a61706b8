-- For each lesson, the latest day up to it on which the student paid.
WITH booked AS (
    SELECT * FROM payment_ledger WHERE CodigoCobranca IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY branch_code, CodigoCobranca ORDER BY src_file, src_pos) = 1
),
lines AS (
    SELECT branch_code, CodigoCobranca, CodigoAluno, Data FROM payment_detail WHERE CodigoCobranca IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY branch_code, CodigoCobranca ORDER BY src_file, src_pos) = 1
),
paid AS (
    SELECT branch_label AS Unidade, CodigoAluno, CASE WHEN regexp_full_match(Data, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(Data, '%d/%m/%Y') AS DATE) END AS day, coalesce(sum(CAST(Valor AS DECIMAL(18,2))), 0) AS amount
    FROM booked JOIN lines USING (branch_code, CodigoCobranca) LEFT JOIN branches USING (branch_code)
    WHERE Estado = 'confirmado' AND CASE WHEN regexp_full_match(Data, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(Data, '%d/%m/%Y') AS DATE) END IS NOT NULL GROUP BY ALL
),
lessons AS (
    SELECT branch_label AS Unidade, CodigoAluno, NomeTurma, CASE WHEN regexp_full_match(DataAula, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(DataAula, '%d/%m/%Y') AS DATE) END AS DataAula, HorarioAula,
           coalesce(bool_or(Presente LIKE '%Presente%'), false) AS present
    FROM attendance_report LEFT JOIN branches USING (branch_code)
    WHERE branch_label IS NOT NULL AND CASE WHEN regexp_full_match(DataAula, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(DataAula, '%d/%m/%Y') AS DATE) END IS NOT NULL GROUP BY ALL
),
latest AS (
    SELECT l.*, (SELECT max(day) FROM paid p WHERE p.Unidade = l.Unidade AND p.CodigoAluno = l.CodigoAluno
                 AND p.day <= l.DataAula) AS last_payment
    FROM lessons l
)
SELECT l.*, CAST(p.amount AS DECIMAL(18,2)) AS last_amount, CAST(l.DataAula - l.last_payment AS INTEGER) AS days_since
FROM latest l LEFT JOIN paid p ON p.Unidade = l.Unidade AND p.CodigoAluno = l.CodigoAluno AND p.day = l.last_payment
