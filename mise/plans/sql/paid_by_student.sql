-- Confirmed payments per student: amount, payments, last detail date.
WITH first_line AS (
    SELECT * FROM (
        SELECT branch_code, CodigoCobranca, CodigoAluno, Data,
               row_number() OVER (PARTITION BY branch_code, CodigoCobranca ORDER BY src_file, src_pos) AS rn
        FROM payment_detail
    ) WHERE rn = 1
),
p AS (
    SELECT b.branch_label AS Unidade, f.CodigoAluno, l.CodigoCobranca, l.Estado,
           CAST(l.Valor AS DECIMAL(18,2)) AS Valor,
           CASE WHEN regexp_full_match(f.Data, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                THEN CAST(try_strptime(f.Data, '%d/%m/%Y') AS DATE) END AS DataPagamento
    FROM payment_ledger l
    LEFT JOIN branches b ON b.branch_code = l.branch_code
    LEFT JOIN first_line f
      ON f.branch_code = l.branch_code AND f.CodigoCobranca IS NOT DISTINCT FROM l.CodigoCobranca
)
SELECT Unidade, CodigoAluno,
       CAST(coalesce(sum(Valor), 0) AS DECIMAL(18,2)) AS Valor_Pago,
       CAST(count(CodigoCobranca) AS BIGINT) AS Qt_Pagamentos,
       max(DataPagamento) AS Data_Ultimo_Pago
FROM p
WHERE Estado = 'confirmado' AND Unidade IS NOT NULL AND CodigoAluno IS NOT NULL
GROUP BY 1, 2
