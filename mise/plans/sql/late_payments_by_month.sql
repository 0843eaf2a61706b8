-- Confirmed payments per branch and due month, and those registered late.
WITH p AS (
    WITH first_line AS (
        SELECT * FROM (
            SELECT branch_code, CodigoCobranca, CodigoAluno, Matricula, Usuario, Data, Curso,
                   row_number() OVER (PARTITION BY branch_code, CodigoCobranca ORDER BY src_file, src_pos) AS rn
            FROM payment_detail
        ) WHERE rn = 1
    ),
    joined AS (
        SELECT l.*, b.branch_label AS Unidade,
               f.branch_code AS f_branch, f.CodigoAluno, f.Matricula, f.Usuario, f.Curso,
               CASE WHEN regexp_full_match(f.Data, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                    THEN CAST(try_strptime(f.Data, '%d/%m/%Y') AS DATE) END AS DataPagamentoDetalhe
        FROM payment_ledger l
        LEFT JOIN branches b ON b.branch_code = l.branch_code
        LEFT JOIN first_line f
          ON f.branch_code = l.branch_code AND f.CodigoCobranca IS NOT DISTINCT FROM l.CodigoCobranca
    )
    SELECT CodigoCobranca, Nome, Documento, CAST(Valor AS DECIMAL(18,2)) AS Valor, Imputado, Saldo,
           FormaPagamento, coalesce(Conta, 'Recebimentos - PagSeguro') AS Conta,
           CASE WHEN regexp_full_match(DataPagamento, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                THEN CAST(try_strptime(DataPagamento, '%d/%m/%Y') AS DATE) END AS DataRegistro,
           Periodo,
           CASE WHEN regexp_full_match(DataVencimento, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                THEN CAST(try_strptime(DataVencimento, '%d/%m/%Y') AS DATE) END AS DataVencimento,
           Estado, Unidade, CodigoAluno, Matricula, Usuario,
           DataPagamentoDetalhe AS DataPagamento, Curso,
           CASE WHEN f_branch IS NULL THEN 'left_only' ELSE 'both' END AS _merge,
           CAST(year(DataPagamentoDetalhe) AS VARCHAR) AS Ano,
           CAST(month(DataPagamentoDetalhe) AS VARCHAR) AS Mes,
           CAST(day(DataPagamentoDetalhe) AS VARCHAR) AS Dia
    FROM joined
)
SELECT Unidade, CAST(year(DataVencimento) AS INTEGER) AS year, CAST(month(DataVencimento) AS INTEGER) AS month,
       CAST(count(*) AS BIGINT) AS payments,
       CAST(count(*) FILTER (WHERE DataRegistro > DataVencimento) AS BIGINT) AS late,
       CAST(coalesce(sum(Valor) FILTER (WHERE DataRegistro > DataVencimento), 0) AS DECIMAL(18,2)) AS late_amount,
       avg(date_diff('day', DataVencimento, DataRegistro)) FILTER (WHERE DataRegistro > DataVencimento) AS mean_days_late
FROM p WHERE Estado = 'confirmado' AND DataRegistro IS NOT NULL AND DataVencimento IS NOT NULL
GROUP BY 1, 2, 3
