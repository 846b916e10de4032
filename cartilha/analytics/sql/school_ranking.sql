WITH schools AS (
    SELECT ano, id_municipio, id_escola, count(*) AS avaliados, count(*) FILTER (literate) AS alfabetizados
    FROM ${scored_pupils} WHERE id_municipio IS NOT NULL AND id_escola IS NOT NULL GROUP BY ALL
),
rated AS (
    SELECT *, alfabetizados / avaliados * 100 AS taxa,
           sum(alfabetizados) OVER town / sum(avaliados) OVER town * 100 AS taxa_municipio
    FROM schools
    WINDOW town AS (PARTITION BY ano, id_municipio)
)
SELECT *, rank() OVER (PARTITION BY ano, id_municipio ORDER BY taxa DESC) AS ranking
FROM rated
WHERE avaliados >= 10
