-- Students who pay, owe or attend but have no enrolment.
WITH s AS (
    SELECT branch_code, CodigoAluno, 'p' AS src FROM payment_detail
    UNION ALL SELECT branch_code, CodigoAluno, 'd' FROM debt_report
    UNION ALL SELECT branch_code, CodigoAluno, 'r' FROM receivable_report
    UNION ALL SELECT branch_code, CodigoAluno, 'a' FROM attendance_report
),
l AS (SELECT b.branch_label AS Unidade, s.CodigoAluno, s.src FROM s LEFT JOIN branches b ON b.branch_code = s.branch_code),
enrolled AS (SELECT DISTINCT b.branch_label AS Unidade, e.CodigoAluno FROM enrolment_report e LEFT JOIN branches b ON b.branch_code = e.branch_code)
SELECT Unidade, CodigoAluno, bool_or(src = 'p') AS in_payments, bool_or(src = 'd') AS in_debts,
       bool_or(src = 'r') AS in_receivables, bool_or(src = 'a') AS in_attendance, CAST(count(*) AS BIGINT) AS rows
FROM l
WHERE NOT EXISTS (SELECT 1 FROM enrolled x WHERE x.Unidade = l.Unidade AND x.CodigoAluno = l.CodigoAluno)
GROUP BY 1, 2
