-- Each state's highest valid rate of a year over all networks.
WITH raw AS (FROM uf)
SELECT sigla_uf, ano, max(taxa_alfabetizacao) AS taxa
FROM ${typed_results}
WHERE rede = 5 AND sigla_uf IS NOT NULL AND taxa_alfabetizacao BETWEEN 0 AND 100
GROUP BY ALL
