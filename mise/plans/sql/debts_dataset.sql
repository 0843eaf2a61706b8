-- dividas: debt report rows that are not interest lines (null type kept).
SELECT r.CodigoAluno, r.Nome, r.Email, r.Telefones,
       CASE WHEN regexp_full_match(r.DataVencimento, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
            THEN CAST(try_strptime(r.DataVencimento, '%d/%m/%Y') AS DATE) END AS DataVencimento,
       r.Conceito, r.Parcela, r.ValorDivida, r.Juro, r.TotalDivida, r.TipoDivida, r.Curso, r.Turma,
       b.branch_label AS Unidade
FROM debt_report r LEFT JOIN branches b ON b.branch_code = r.branch_code
WHERE r.Conceito IS DISTINCT FROM 'Juro'
