-- Each branch's ledger ranked newest payment id first.
SELECT b.branch_label AS Unidade,
       CAST(row_number() OVER (PARTITION BY b.branch_label
            ORDER BY coalesce(regexp_full_match(l.CodigoCobranca, '[0-9]+'), false) DESC,
                     length(CASE WHEN regexp_full_match(l.CodigoCobranca, '[0-9]+') THEN regexp_replace(l.CodigoCobranca, '^0+', '') END) DESC NULLS LAST,
                     CASE WHEN regexp_full_match(l.CodigoCobranca, '[0-9]+') THEN regexp_replace(l.CodigoCobranca, '^0+', '') END DESC NULLS LAST,
                     CASE WHEN NOT coalesce(regexp_full_match(l.CodigoCobranca, '[0-9]+'), false) THEN l.CodigoCobranca END DESC NULLS LAST,
                     l.src_file, l.src_pos) AS BIGINT) AS position,
       l.CodigoCobranca, l.Estado, l.Valor, l.src_file, l.src_pos
FROM payment_ledger l LEFT JOIN branches b ON b.branch_code = l.branch_code
