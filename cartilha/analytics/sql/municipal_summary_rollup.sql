SELECT ano, coalesce(r.regiao, '*') AS regiao, coalesce(r.cod_uf, '*') AS cod_uf,
       count(*) AS municipios, count(*) FILTER (taxa < 40) AS criticos,
       avg(taxa) AS taxa_media, median(taxa) AS taxa_mediana,
       min(taxa) AS taxa_minima, max(taxa) AS taxa_maxima
FROM ${municipal_rates} r
GROUP BY ano, ROLLUP (r.regiao, r.cod_uf)
