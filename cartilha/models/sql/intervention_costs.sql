-- What each kind of intervention would cost for each municipality's pupils of 2024.
WITH prices AS (
    SELECT tipo, sum(custo) / sum(alunos) AS price
    FROM (SELECT DISTINCT * FROM intervencoes)
    WHERE tipo IS NOT NULL AND alunos > 0 AND custo > 0 AND isfinite(custo)
    GROUP BY tipo
),
pupils AS (
    SELECT id_municipio, count(DISTINCT id_aluno) AS matriculados
    FROM aluno WHERE ano = 2024 AND id_municipio IS NOT NULL GROUP BY id_municipio
)
SELECT id_municipio, tipo, matriculados, price * matriculados AS custo FROM pupils, prices
