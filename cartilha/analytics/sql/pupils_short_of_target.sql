WITH towns AS (
    SELECT ano, cod_uf, id_municipio, count(*) AS scored, count(*) FILTER (literate) AS reading,
           ceil(round(least(100, max(meta_alfabetizacao_2030)) * scored / 100, 6))::BIGINT AS needed
    FROM ${scored_pupils} JOIN ${target_editions} USING (id_municipio, ano)
    WHERE meta_alfabetizacao_2030 IS NOT NULL
    GROUP BY ano, cod_uf, id_municipio
)
SELECT ano, cod_uf, count(*) AS municipios, count(*) FILTER (reading < needed) AS abaixo_da_meta,
       sum(scored)::BIGINT AS avaliados, sum(reading)::BIGINT AS alfabetizados,
       sum(greatest(needed - reading, 0))::BIGINT AS faltam
FROM towns
GROUP BY ano, cod_uf
