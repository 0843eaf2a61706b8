-- Payment detail lines typed, with branch label and payment key.
SELECT d.CodigoAluno, d.Matricula, d.Nome, d.CodigoCobranca, d.Email, d.Conceito, d.Curso, d.Parcela,
       d.Valor, d.FormaPagamento, d.Usuario,
       CASE WHEN regexp_full_match(d.Data, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
            THEN CAST(try_strptime(d.Data, '%d/%m/%Y') AS DATE) END AS Data,
       d.Estado, d.Documento, d.Endereco, d.Bairro, d.CEP, d.Cidade,
       b.branch_label AS Unidade, b.branch_label || '_' || d.CodigoCobranca AS chave_unica
FROM payment_detail d LEFT JOIN branches b ON b.branch_code = d.branch_code
