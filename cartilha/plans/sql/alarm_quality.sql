SELECT ambiente, hora, count(p.valor) AS pontos, sum(p.valor) AS valor,
       if(sum(p.valor) >= 1, 'ALARM', 'OK') AS estado
FROM ${namespace_hours}
LEFT JOIN (FROM ${dated_points} WHERE nome = 'QualidadeChecksFalhos') p USING (ambiente, hora)
GROUP BY ambiente, hora
