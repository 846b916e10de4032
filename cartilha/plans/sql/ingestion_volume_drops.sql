WITH volumes AS (
    SELECT ambiente, tabela, dia, max(valor) AS registros
    FROM ${dated_points} WHERE nome = 'RegistrosIngeridos' AND tabela IS NOT NULL GROUP BY ALL
)
SELECT this.*, count(*) AS dias_base, median(earlier.registros) AS mediana_base
FROM volumes this JOIN volumes earlier USING (ambiente, tabela)
WHERE this.dia - earlier.dia BETWEEN 1 AND 7
GROUP BY ALL
HAVING dias_base >= 3 AND this.registros < mediana_base / 2
