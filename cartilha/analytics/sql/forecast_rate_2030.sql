SELECT *, meta_2030 - prevista_2030 > 0.000001 AS em_risco
FROM (
    SELECT id_municipio, count(*) AS anos,
           least(100, greatest(0, avg(taxa) + regr_slope(taxa, ano) * (2030 - avg(ano)))) AS prevista_2030
    FROM ${municipal_rates} GROUP BY id_municipio HAVING count(*) >= 3
)
LEFT JOIN (
    SELECT id_municipio, arg_max(meta_alfabetizacao_2030, ano) AS meta_2030
    FROM ${target_editions} WHERE meta_alfabetizacao_2030 IS NOT NULL GROUP BY id_municipio
) USING (id_municipio)
