-- resumo_alunos_turma: names, contracts, attendance summary, paid, overdue
-- and upcoming, chained by full outer joins on the student.
WITH e AS (
    SELECT r.CodigoAluno, r.Matricula, r.Nome, r.Curso, r.Estado, b.branch_label AS Unidade
    FROM enrolment_report r LEFT JOIN branches b ON b.branch_code = r.branch_code
),
names AS (SELECT DISTINCT Unidade, CodigoAluno, Nome FROM e),
contracts AS (
    SELECT Unidade, CodigoAluno, CAST(count(Matricula) AS BIGINT) AS Contratos_ativos
    FROM e
    WHERE regexp_matches(Estado, '^hab', 'i')
      AND regexp_matches(Curso, '(gastronomia|cozinheiro|confeitaria.pro)', 'i')
      AND Unidade IS NOT NULL AND CodigoAluno IS NOT NULL
    GROUP BY 1, 2
),
a AS (
    SELECT r.CodigoAluno, r.NomeTurma, r.SalaAula, r.Presente, b.branch_label AS Unidade,
           CASE WHEN regexp_full_match(r.DataAula, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                THEN CAST(try_strptime(r.DataAula, '%d/%m/%Y') AS DATE) END AS DataAula
    FROM attendance_report r LEFT JOIN branches b ON b.branch_code = r.branch_code
),
anchor AS (SELECT max(DataAula) AS A FROM a),
k AS (
    SELECT * FROM a
    WHERE contains(SalaAula, 'Cozinha') AND Presente IS NOT NULL
      AND Unidade IS NOT NULL AND CodigoAluno IS NOT NULL AND NomeTurma IS NOT NULL
),
lp AS (
    SELECT Unidade, CodigoAluno, NomeTurma, max(DataAula) AS UltimaPresenca,
           (SELECT A FROM anchor) AS UltimaFreqLancada
    FROM k WHERE contains(Presente, 'Presente') GROUP BY 1, 2, 3
),
tot AS (
    SELECT Unidade, CodigoAluno, NomeTurma,
           CAST(count(*) FILTER (WHERE Presente = 'Ausente') AS BIGINT) AS Ausente,
           CAST(count(*) FILTER (WHERE Presente = 'Justificado') AS BIGINT) AS Justificado,
           CAST(count(*) FILTER (WHERE Presente = 'Presente') AS BIGINT) AS Presente
    FROM k GROUP BY 1, 2, 3
),
r30 AS (
    SELECT Unidade, CodigoAluno, NomeTurma,
           CAST(count(*) FILTER (WHERE Presente = 'Ausente') AS BIGINT) AS Ausente_30,
           CAST(count(*) FILTER (WHERE Presente = 'Justificado') AS BIGINT) AS Jutif_30,
           CAST(count(*) FILTER (WHERE Presente = 'Presente') AS BIGINT) AS Presente_30
    FROM k WHERE DataAula >= (SELECT A FROM anchor) - 30 GROUP BY 1, 2, 3
),
freq AS (
    SELECT tot.Unidade, tot.CodigoAluno, tot.NomeTurma, lp.UltimaPresenca, lp.UltimaFreqLancada,
           tot.Ausente, tot.Justificado, tot.Presente, r30.Ausente_30, r30.Jutif_30, r30.Presente_30
    FROM tot
    LEFT JOIN lp ON lp.Unidade = tot.Unidade AND lp.CodigoAluno = tot.CodigoAluno AND lp.NomeTurma = tot.NomeTurma
    LEFT JOIN r30 ON r30.Unidade = tot.Unidade AND r30.CodigoAluno = tot.CodigoAluno AND r30.NomeTurma = tot.NomeTurma
),
first_line AS (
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
),
paid AS (
    SELECT Unidade, CodigoAluno,
           CAST(coalesce(sum(Valor), 0) AS DECIMAL(18,2)) AS Valor_Pago,
           CAST(count(CodigoCobranca) AS BIGINT) AS Qt_Pagamentos,
           max(DataPagamento) AS Data_Ultimo_Pago
    FROM p WHERE Estado = 'confirmado' AND Unidade IS NOT NULL AND CodigoAluno IS NOT NULL
    GROUP BY 1, 2
),
d AS (
    SELECT b.branch_label AS Unidade, r.CodigoAluno, r.Parcela,
           CAST(r.ValorDivida AS DECIMAL(18,2)) AS ValorDivida,
           CASE WHEN regexp_full_match(r.DataVencimento, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                THEN CAST(try_strptime(r.DataVencimento, '%d/%m/%Y') AS DATE) END AS DataVencimento
    FROM debt_report r LEFT JOIN branches b ON b.branch_code = r.branch_code
    WHERE r.Conceito IS DISTINCT FROM 'Juro'
),
overdue AS (
    SELECT Unidade, CodigoAluno,
           CAST(coalesce(sum(ValorDivida), 0) AS DECIMAL(18,2)) AS Valor_Vencido,
           CAST(count(Parcela) AS BIGINT) AS Qt_Parcelas_Vencidas,
           min(DataVencimento) AS Data_Primeiro_Vencimento
    FROM d WHERE Unidade IS NOT NULL AND CodigoAluno IS NOT NULL
    GROUP BY 1, 2
),
rc AS (
    SELECT b.branch_label AS Unidade, x.CodigoAluno,
           CAST(x.Saldo AS DECIMAL(18,2)) AS Saldo, CAST(x.Parcela AS INTEGER) AS Parcela,
           CASE WHEN regexp_full_match(x.DataVencimento, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                THEN CAST(try_strptime(x.DataVencimento, '%d/%m/%Y') AS DATE) END AS DataVencimento
    FROM receivable_report x LEFT JOIN branches b ON b.branch_code = x.branch_code
    WHERE x.Conceito IS DISTINCT FROM 'Juro'
),
u AS (
    SELECT * FROM rc
    WHERE DataVencimento > (SELECT max(DataVencimento) FROM d)
      AND Unidade IS NOT NULL AND CodigoAluno IS NOT NULL
),
modes AS (
    SELECT Unidade, CodigoAluno, Saldo FROM (
        SELECT Unidade, CodigoAluno, Saldo,
               row_number() OVER (PARTITION BY Unidade, CodigoAluno ORDER BY count(*) DESC, Saldo ASC) AS rn
        FROM u WHERE Saldo IS NOT NULL GROUP BY 1, 2, 3
    ) WHERE rn = 1
),
upcoming AS (
    SELECT g.Unidade, g.CodigoAluno, g.Valor_a_Pagar, modes.Saldo AS Parcela_Contrato,
           g.Qt_Parcelas_A_Vencer, g.Qt_Total_Parcelas, g.Data_Proximo_Vencimento
    FROM (
        SELECT Unidade, CodigoAluno,
               CAST(coalesce(sum(Saldo), 0) AS DECIMAL(18,2)) AS Valor_a_Pagar,
               CAST(count(Parcela) AS BIGINT) AS Qt_Parcelas_A_Vencer,
               max(Parcela) AS Qt_Total_Parcelas,
               min(DataVencimento) AS Data_Proximo_Vencimento
        FROM u GROUP BY 1, 2
    ) g LEFT JOIN modes ON modes.Unidade = g.Unidade AND modes.CodigoAluno = g.CodigoAluno
)
SELECT Unidade, CodigoAluno, Nome, Contratos_ativos,
       NomeTurma, UltimaPresenca, UltimaFreqLancada, Ausente, Justificado, Presente,
       Ausente_30, Jutif_30, Presente_30,
       Valor_Pago, Qt_Pagamentos, Data_Ultimo_Pago,
       Valor_Vencido, Qt_Parcelas_Vencidas, Data_Primeiro_Vencimento,
       Valor_a_Pagar, Parcela_Contrato, Qt_Parcelas_A_Vencer, Qt_Total_Parcelas, Data_Proximo_Vencimento
FROM names
FULL JOIN contracts USING (Unidade, CodigoAluno)
FULL JOIN freq USING (Unidade, CodigoAluno)
FULL JOIN paid USING (Unidade, CodigoAluno)
FULL JOIN overdue USING (Unidade, CodigoAluno)
FULL JOIN upcoming USING (Unidade, CodigoAluno)
