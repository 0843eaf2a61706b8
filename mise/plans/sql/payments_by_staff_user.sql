-- Payment lines per staff login and month of the line date.
WITH l AS (
    SELECT b.branch_label AS Unidade, d.Usuario, d.CodigoCobranca, d.CodigoAluno,
           CAST(d.Valor AS DECIMAL(18,2)) AS v, CASE WHEN regexp_full_match(d.Data, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(d.Data, '%d/%m/%Y') AS DATE) END AS dt
    FROM payment_detail d LEFT JOIN branches b ON b.branch_code = d.branch_code
)
SELECT Unidade, Usuario, CAST(year(dt) AS INTEGER) AS year, CAST(month(dt) AS INTEGER) AS month,
       CAST(count(*) AS BIGINT) AS lines, CAST(coalesce(sum(v), 0) AS DECIMAL(18,2)) AS amount,
       CAST(count(DISTINCT CodigoCobranca) AS BIGINT) AS payments,
       CAST(count(DISTINCT CodigoAluno) AS BIGINT) AS students
FROM l GROUP BY 1, 2, 3, 4
