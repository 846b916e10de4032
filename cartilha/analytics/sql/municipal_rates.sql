-- Each municipality's highest valid rate of a year over all networks, with its state and region.
SELECT rates.*, coalesce(regiao, '?') AS regiao
FROM (
    SELECT id_municipio, left(id_municipio::VARCHAR, 2) AS cod_uf, ano, max(taxa_alfabetizacao) AS taxa
    FROM ${typed_municipal_results}
    WHERE rede = 5 AND id_municipio IS NOT NULL AND taxa_alfabetizacao BETWEEN 0 AND 100
    GROUP BY ALL
) rates
LEFT JOIN estados USING (cod_uf)
