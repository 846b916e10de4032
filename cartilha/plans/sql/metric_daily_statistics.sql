SELECT ambiente, nome, unidade, coalesce(tabela, '*') AS tabela, dia,
       count(*) AS pontos, sum(valor) AS soma, avg(valor) AS media,
       min(valor) AS minimo, max(valor) AS maximo, last(valor ORDER BY ts, valor) AS ultimo
FROM ${dated_points}
GROUP BY ALL
