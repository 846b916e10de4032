SELECT tabela, coluna, regexp_replace(valor, '[0-9]+', '9', 'g') AS forma,
       count(*) AS ocorrencias, min(valor) AS exemplo
FROM ${bronze_cells}
WHERE regexp_matches(coluna, 'alfabetizacao|participacao|portugues')
  AND valor IS NOT NULL AND number IS NULL
GROUP BY ALL
