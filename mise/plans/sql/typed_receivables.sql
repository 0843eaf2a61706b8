-- The receivable report typed, interest lines included.
SELECT r.CodigoAluno, r.Nome, r.Telefones,
       CASE WHEN regexp_full_match(r.DataVencimento, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
            THEN CAST(try_strptime(r.DataVencimento, '%d/%m/%Y') AS DATE) END AS DataVencimento,
       r.Conceito, r.Parcela, r.Saldo, r.Juro, r.Valor, r.TipoDivida, r.Curso, r.Turma,
       b.branch_label AS Unidade
FROM receivable_report r LEFT JOIN branches b ON b.branch_code = r.branch_code
