SELECT ano, sigla_uf, taxa_alfabetizacao, media_portugues, meta_alfabetizacao_2030,
       distancia_meta_2030, percentual_participacao,
       CASE WHEN taxa_alfabetizacao IS NOT NULL
            THEN rank() OVER (PARTITION BY ano ORDER BY taxa_alfabetizacao DESC NULLS LAST)
       END AS ranking_nacional,
       CASE WHEN distancia_meta_2030 <= 0 THEN 'Meta atingida'
            WHEN distancia_meta_2030 > 40 THEN 'Crítico'
            WHEN distancia_meta_2030 > 20 THEN 'Em risco'
            ELSE 'No caminho' END AS situacao_meta_2030
FROM ${silver_states}
WHERE rede = 'Total'
