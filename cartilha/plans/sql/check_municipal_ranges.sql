WITH rules(tabela, pattern, low, high) AS (
    VALUES ('municipio', 'taxa_alfabetizacao', 0, 100),
           ('municipio', 'media_portugues', 500, 1000),
           ('municipio', 'proporcao_aluno_nivel%', 0, NULL),
           ('meta_municipio', 'meta_alfabetizacao%', NULL, 100),
           ('meta_municipio', 'percentual_participacao', 0, 100)
)
SELECT tabela, coluna,
       count(number) AS avaliados,
       count(*) FILTER (number < low) AS abaixo,
       count(*) FILTER (number > high) AS acima,
       abaixo + acima AS violacoes,
       violacoes = 0 AS passou
FROM ${bronze_cells} JOIN rules USING (tabela)
WHERE coluna LIKE pattern
GROUP BY tabela, coluna
