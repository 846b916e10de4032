SELECT tabela, ano, rede, DATE '2026-08-11' AS processamento_date,
       count(*) AS registros,
       count(meta_alfabetizacao_2030) AS com_meta,
       count(*) - count(taxa_alfabetizacao) AS sem_taxa,
       min(distancia_meta_2030) AS distancia_minima,
       max(distancia_meta_2030) AS distancia_maxima
FROM (
    SELECT 'uf' AS tabela, * FROM ${silver_states}
    UNION ALL BY NAME
    SELECT 'municipio' AS tabela, * FROM ${silver_municipalities}
)
GROUP BY tabela, ano, rede
