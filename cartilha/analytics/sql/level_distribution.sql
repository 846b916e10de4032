WITH kept AS (
    SELECT DISTINCT ano, id_municipio, list_value(*COLUMNS('^proporcao_')) AS shares
    FROM ${typed_municipal_results}
    WHERE rede = 5 AND id_municipio IS NOT NULL
),
levels AS (
    SELECT ano, left(id_municipio::VARCHAR, 2) AS cod_uf,
           generate_subscripts(shares, 1) - 1 AS nivel, unnest(shares) AS share
    FROM kept WHERE list_sum(shares) BETWEEN 99 AND 101
)
SELECT ano, cod_uf, nivel, count(*) AS linhas, avg(share) AS proporcao_media,
       sum(avg(share)) OVER (PARTITION BY ano, cod_uf ORDER BY nivel) AS proporcao_acumulada
FROM levels
GROUP BY ano, cod_uf, nivel
