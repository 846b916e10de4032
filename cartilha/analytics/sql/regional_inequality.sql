WITH members AS (SELECT ano, unnest([regiao, '*']) AS regiao, cod_uf, taxa FROM ${municipal_rates}),
placed AS (
    SELECT *,
           row_number() OVER (PARTITION BY ano, regiao ORDER BY taxa) AS place,
           avg(taxa) OVER (PARTITION BY ano, regiao, cod_uf) AS state_mean
    FROM members
)
SELECT ano, regiao, count(*) AS municipios,
       (2 * sum(place * taxa) / nullif(sum(taxa), 0) - count(*) - 1) / count(*) AS gini,
       quantile_cont(taxa, 0.1) AS p10, quantile_cont(taxa, 0.9) AS p90,
       max(state_mean) - min(state_mean) AS amplitude_estadual
FROM placed
GROUP BY ano, regiao
