SELECT ambiente, hora, count(p.valor) AS pontos, min(p.valor) AS valor,
       if(min(p.valor) < 1, 'ALARM', 'OK') AS estado,
       count(DISTINCT tabela) FILTER (p.valor < 1) AS tabelas_com_falha
FROM ${namespace_hours}
LEFT JOIN (FROM ${dated_points} WHERE nome = 'IngestaoSucesso') p USING (ambiente, hora)
GROUP BY ambiente, hora
