SELECT tabela, coluna,
       count(*) FILTER (is_cell) AS registros,
       registros - count(valor) AS nulos,
       round_even(nulos / nullif(registros, 0) * 100 * 100, 0) / 100 AS percentual,
       count(DISTINCT valor) AS distintos,
       nulos = 0 AS passou
FROM ${bronze_cells}
GROUP BY tabela, coluna
