-- Students with overdue money and every name, phone and e-mail on their debt lines.
WITH d AS (
    SELECT r.CodigoAluno, r.Nome, r.Email, r.Telefones,
           CASE WHEN regexp_full_match(r.DataVencimento, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                THEN CAST(try_strptime(r.DataVencimento, '%d/%m/%Y') AS DATE) END AS DataVencimento,
           r.Conceito, r.Parcela, r.ValorDivida, r.Juro, r.TotalDivida, r.TipoDivida, r.Curso, r.Turma,
           b.branch_label AS Unidade
    FROM debt_report r LEFT JOIN branches b ON b.branch_code = r.branch_code
    WHERE r.Conceito IS DISTINCT FROM 'Juro'
)
SELECT Unidade, CodigoAluno,
       CAST(coalesce(sum(CAST(ValorDivida AS DECIMAL(18,2))), 0) AS DECIMAL(18,2)) AS Valor_Vencido,
       min(DataVencimento) AS Data_Primeiro_Vencimento,
       coalesce(list_sort(list_distinct(list(Nome) FILTER (WHERE Nome IS NOT NULL))), []) AS names,
       coalesce(list_sort(list_distinct(list(trim(Telefones, ' ')) FILTER (WHERE trim(Telefones, ' ') <> ''))), []) AS phones,
       coalesce(list_sort(list_distinct(list(lower(trim(Email, ' '))) FILTER (WHERE lower(trim(Email, ' ')) <> ''))), []) AS emails
FROM d WHERE Unidade IS NOT NULL AND CodigoAluno IS NOT NULL
GROUP BY 1, 2
HAVING coalesce(sum(CAST(ValorDivida AS DECIMAL(18,2))), 0) > 0
