SELECT data_entrega,
       count(*) AS registros,
       count(*) FILTER (ano IS NULL OR id_municipio IS NULL OR rede IS NULL) AS sem_chave,
       count(*) - count(DISTINCT (ano, id_municipio, rede)) AS repetidos,
       count(*) - count(taxa_alfabetizacao) AS sem_taxa,
       count(*) FILTER (taxa_alfabetizacao NOT BETWEEN 0 AND 100) AS fora_da_faixa
FROM ${scan_csv_gzip}
GROUP BY data_entrega
