WITH pupils AS (
    SELECT DISTINCT a.id_aluno, a.ano, a.id_municipio, coalesce(a.rede::VARCHAR, '?') AS network,
           s.proficiencia, s.literate
    FROM aluno a LEFT JOIN ${scored_pupils} s USING (id_aluno)
    WHERE a.id_municipio IS NOT NULL
)
SELECT ano, id_municipio, coalesce(network, 'Total') AS rede,
       count(*) AS alunos, count(proficiencia) AS avaliados, count(*) FILTER (literate) AS alfabetizados,
       alfabetizados / nullif(avaliados, 0) * 100 AS taxa_alfabetizacao,
       avg(proficiencia) AS media_portugues,
       avaliados / alunos * 100 AS percentual_participacao
FROM pupils
GROUP BY ano, id_municipio, ROLLUP (network)
