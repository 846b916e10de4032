WITH rates AS (
    SELECT 'municipio' AS nivel, id_municipio::VARCHAR AS entidade, ano, taxa FROM ${municipal_rates}
    UNION ALL
    SELECT 'uf', sigla_uf, ano, taxa FROM ${state_rates}
),
changes AS (
    SELECT nivel, entidade, b.ano, b.taxa - a.taxa AS variacao,
           median(b.taxa - a.taxa) OVER (PARTITION BY nivel, b.ano) AS mediana
    FROM rates a JOIN rates b USING (nivel, entidade)
    WHERE a.ano = b.ano - 1
)
SELECT *, median(abs(variacao - mediana)) OVER (PARTITION BY nivel, ano) AS desvio,
       (variacao - mediana) / (1.4826 * nullif(desvio, 0)) AS escore
FROM changes
QUALIFY variacao < 0 AND escore < -3.5
