WITH rates AS (FROM ${municipal_rates})
SELECT b.id_municipio, b.ano, a.taxa AS taxa_anterior, b.taxa,
       b.taxa - a.taxa AS variacao_pontos,
       round_even(variacao_pontos / nullif(a.taxa, 0) * 100 * 100, 0) / 100 AS variacao_percentual,
       CASE sign(variacao_pontos) WHEN 1 THEN 'Avançou' WHEN -1 THEN 'Regrediu' ELSE 'Estável'
       END AS tendencia
FROM rates a JOIN rates b ON a.id_municipio = b.id_municipio AND a.ano = b.ano - 1
