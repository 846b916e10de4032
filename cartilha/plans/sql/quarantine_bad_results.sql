WITH raw AS (SELECT *, taxa_alfabetizacao AS rate_text, media_portugues AS score_text FROM municipio),
flagged AS (
    SELECT ano, id_municipio, rede, rate_text, score_text,
           id_municipio IS NULL OR rede IS NULL OR taxa_alfabetizacao IS NULL AS incompleto,
           coalesce(taxa_alfabetizacao NOT BETWEEN 0 AND 100
                    OR media_portugues NOT BETWEEN 500 AND 1000, false) AS fora_da_faixa,
           id_municipio IS NOT NULL AND rede IS NOT NULL
           AND count(DISTINCT taxa_alfabetizacao) OVER (PARTITION BY ano, id_municipio, rede) > 1
               AS conflito
    FROM ${typed_results}
)
SELECT * RENAME (rate_text AS taxa_alfabetizacao, score_text AS media_portugues)
FROM flagged
WHERE incompleto OR fora_da_faixa OR conflito
