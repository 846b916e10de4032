SELECT data_entrega AS geracao_date, lugar[:2] AS cod_uf,
       count(*) AS total_municipios,
       avg(taxa_alfabetizacao) AS taxa_media,
       min(taxa_alfabetizacao) AS taxa_minima,
       max(taxa_alfabetizacao) AS taxa_maxima,
       count(*) FILTER (taxa_alfabetizacao < 40) AS municipios_criticos,
       count(*) FILTER (distancia_meta_2030 <= 0) AS municipios_meta_atingida
FROM ${delivered_silver}
WHERE tabela = 'municipio' AND rede = 'Total' AND ano = 2024
  AND data_entrega IN (SELECT data_entrega FROM entregas_csv WHERE tabela = 'meta_municipio')
GROUP BY ALL
