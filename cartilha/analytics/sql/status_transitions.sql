WITH bands AS (
    SELECT id_municipio, cod_uf, ano, meta_alfabetizacao_2030 - taxa AS gap,
           CASE WHEN gap IS NULL THEN 'Sem meta' WHEN gap <= 0 THEN 'Meta atingida'
                WHEN gap > 40 THEN 'Crítico' WHEN gap > 20 THEN 'Em risco'
                ELSE 'No caminho' END AS band
    FROM ${municipal_rates} LEFT JOIN ${target_editions} USING (id_municipio, ano)
)
SELECT b.ano, b.cod_uf, a.band AS situacao_anterior, b.band AS situacao, count(*) AS municipios,
       count(*) / sum(count(*)) OVER (PARTITION BY b.ano, b.cod_uf, a.band) * 100 AS percentual
FROM bands a JOIN bands b ON a.id_municipio = b.id_municipio AND a.ano = b.ano - 1
GROUP BY b.ano, b.cod_uf, a.band, b.band
