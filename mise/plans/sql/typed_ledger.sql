-- The payment ledger typed, with branch label and payment key.
SELECT l.CodigoCobranca, l.Nome, l.Documento, CAST(l.Valor AS DECIMAL(18,2)) AS Valor, l.Imputado, l.Saldo,
       l.FormaPagamento, coalesce(l.Conta, 'Recebimentos - PagSeguro') AS Conta,
       CASE WHEN regexp_full_match(l.DataPagamento, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
            THEN CAST(try_strptime(l.DataPagamento, '%d/%m/%Y') AS DATE) END AS DataPagamento,
       l.Periodo,
       CASE WHEN regexp_full_match(l.DataVencimento, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
            THEN CAST(try_strptime(l.DataVencimento, '%d/%m/%Y') AS DATE) END AS DataVencimento,
       l.Estado, b.branch_label AS Unidade, b.branch_label || '_' || l.CodigoCobranca AS chave_unica
FROM payment_ledger l LEFT JOIN branches b ON b.branch_code = l.branch_code
