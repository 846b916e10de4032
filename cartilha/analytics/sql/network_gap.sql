WITH rates AS (
    SELECT ano, id_municipio, rede, max(taxa_alfabetizacao) AS taxa
    FROM ${typed_municipal_results} WHERE taxa_alfabetizacao BETWEEN 0 AND 100 GROUP BY ALL
)
SELECT ano, left(id_municipio::VARCHAR, 2) AS cod_uf, count(*) AS municipios,
       avg(m.taxa) AS taxa_municipal, avg(e.taxa) AS taxa_estadual,
       count(*) FILTER (m.taxa > e.taxa) AS municipal_a_frente,
       count(*) FILTER (e.taxa > m.taxa) AS estadual_a_frente,
       max(abs(m.taxa - e.taxa)) AS maior_diferenca
FROM rates m JOIN rates e USING (ano, id_municipio)
WHERE m.rede = 2 AND e.rede = 3
GROUP BY ALL
