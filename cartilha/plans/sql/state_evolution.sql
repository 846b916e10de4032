WITH overall AS (FROM ${silver_states} WHERE rede = 'Total')
SELECT a.sigla_uf,
       a.taxa_alfabetizacao AS taxa_2023,
       b.taxa_alfabetizacao AS taxa_2024,
       b.meta_alfabetizacao_2030,
       taxa_2024 - taxa_2023 AS variacao_pontos,
       round_even(variacao_pontos / nullif(taxa_2023, 0) * 100 * 100, 0) / 100 AS variacao_percentual,
       CASE sign(variacao_pontos) WHEN 1 THEN 'Avançou' WHEN -1 THEN 'Regrediu' ELSE 'Estável'
       END AS tendencia,
       b.meta_alfabetizacao_2030 - taxa_2024 AS distancia_meta_2030
FROM overall a JOIN overall b ON a.sigla_uf IS NOT DISTINCT FROM b.sigla_uf
WHERE a.ano = 2023 AND b.ano = 2024
