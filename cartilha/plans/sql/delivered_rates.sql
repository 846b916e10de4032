-- Every complete municipal key on every municipal delivery date: whether it is `held`, and its rate.
WITH records AS (FROM ${scan_csv_gzip}),
grid AS (
    SELECT *, unnest((SELECT list(DISTINCT data_entrega) FROM records)) AS data_entrega
    FROM (SELECT DISTINCT ano, id_municipio, rede FROM records)
    WHERE ano IS NOT NULL AND id_municipio IS NOT NULL AND rede IS NOT NULL
)
SELECT ano, id_municipio, rede, data_entrega,
       count(records.ano) > 0 AS held, max(taxa_alfabetizacao) AS rate
FROM grid LEFT JOIN records USING (ano, id_municipio, rede, data_entrega)
GROUP BY ALL
