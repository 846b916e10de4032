WITH keys AS (
    SELECT DISTINCT ano, id_municipio, rede FROM ${clean_municipal_results}
    WHERE id_municipio IS NOT NULL AND rede IS NOT NULL
),
judged AS (
    SELECT k.ano, k.rede,
           count(DISTINCT meta_alfabetizacao_2030) FILTER (t.ano = k.ano AND t.rede = k.rede) AS numbers,
           CASE WHEN count(t.ano) = 0 THEN 'sem_municipio'
                WHEN count(*) FILTER (t.ano = k.ano) = 0 THEN 'sem_ano'
                WHEN count(*) FILTER (t.ano = k.ano AND t.rede = k.rede) = 0 THEN 'sem_rede'
                WHEN numbers = 0 THEN 'meta_ilegivel'
                WHEN numbers > 1 THEN 'ambigua'
                ELSE 'ok' END AS situacao
    FROM keys k LEFT JOIN ${clean_municipal_targets} t USING (id_municipio)
    GROUP BY k.ano, k.id_municipio, k.rede
)
SELECT ano, rede, situacao, count(*) AS chaves,
       count(*) / sum(count(*)) OVER (PARTITION BY ano, rede) * 100 AS percentual
FROM judged
GROUP BY ano, rede, situacao
