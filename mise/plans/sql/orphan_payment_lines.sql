-- Detail lines whose payment id is missing from the branch's ledger.
SELECT b.branch_label AS Unidade, CAST(count(*) AS BIGINT) AS lines,
       CAST(count(DISTINCT d.CodigoCobranca) AS BIGINT) AS payment_ids,
       CAST(count(DISTINCT d.CodigoAluno) AS BIGINT) AS students
FROM payment_detail d LEFT JOIN branches b ON b.branch_code = d.branch_code
WHERE d.CodigoCobranca IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM payment_ledger l
                  WHERE l.branch_code = d.branch_code AND l.CodigoCobranca = d.CodigoCobranca)
GROUP BY 1
