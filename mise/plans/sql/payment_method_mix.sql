-- Confirmed ledger amounts per branch and payment method, with each method's share.
WITH m AS (
    SELECT b.branch_label AS Unidade, l.FormaPagamento, CAST(count(*) AS BIGINT) AS payments,
           CAST(coalesce(sum(CAST(l.Valor AS DECIMAL(18,2))), 0) AS DECIMAL(18,2)) AS amount
    FROM payment_ledger l LEFT JOIN branches b ON b.branch_code = l.branch_code
    WHERE l.Estado = 'confirmado'
    GROUP BY 1, 2
)
SELECT Unidade, FormaPagamento, payments, amount,
       CASE WHEN sum(amount) OVER (PARTITION BY Unidade) <> 0
            THEN CAST(amount AS DOUBLE) / CAST(sum(amount) OVER (PARTITION BY Unidade) AS DOUBLE) END AS share
FROM m
