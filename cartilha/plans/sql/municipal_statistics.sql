-- The 2024 municipal results per state, unrounded.
SELECT id_municipio[:2] AS cod_uf,
       count(*) AS total_municipios,
       avg(taxa_alfabetizacao) AS taxa_media,
       min(taxa_alfabetizacao) AS taxa_minima,
       max(taxa_alfabetizacao) AS taxa_maxima,
       count(*) FILTER (taxa_alfabetizacao < 40) AS municipios_criticos,
       count(*) FILTER (distancia_meta_2030 <= 0) AS municipios_meta_atingida
FROM ${silver_municipalities}
WHERE rede = 'Total' AND ano = 2024
GROUP BY cod_uf
