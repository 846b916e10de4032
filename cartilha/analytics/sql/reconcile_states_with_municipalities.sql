WITH weighted AS (
    SELECT ano, sigla_uf, count(*) AS counted, sum(taxa * populacao) / sum(populacao) AS taxa_ponderada
    FROM ${municipal_rates} JOIN municipio_perfil USING (id_municipio) JOIN estados USING (cod_uf)
    WHERE populacao > 0
    GROUP BY ALL
)
SELECT ano, sigla_uf, taxa AS taxa_publicada, coalesce(counted, 0) AS municipios, taxa_ponderada,
       taxa - taxa_ponderada AS diferenca
FROM ${state_rates} FULL JOIN weighted USING (ano, sigla_uf)
WHERE sigla_uf IN (SELECT sigla_uf FROM estados)
