SELECT ambiente, 'qualidade' AS alarme, hora, count(*) AS pontos, sum(p.valor) AS valor,
       if(sum(p.valor) >= 1, 'ALARM', 'OK') AS estado
FROM ${dated_points} p WHERE nome = 'QualidadeChecksFalhos' GROUP BY ambiente, hora
UNION ALL
SELECT ambiente, 'ingestao', hora, count(*), min(valor), if(min(valor) < 1, 'ALARM', 'OK')
FROM ${dated_points} WHERE nome = 'IngestaoSucesso' GROUP BY ambiente, hora
