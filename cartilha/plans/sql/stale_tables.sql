SELECT ambiente, tabela,
       max(ts) AS ultima_tentativa,
       max(ts) FILTER (valor >= 1) AS ultimo_sucesso,
       ((SELECT floor(epoch(max(ts))) FROM metricas) - floor(epoch(ultimo_sucesso))) / 3600
           AS horas_sem_sucesso,
       coalesce((SELECT floor(epoch(max(ts))) FROM metricas) - floor(epoch(ultimo_sucesso)) > 86400, true)
           AS atrasada
FROM ${dated_points}
WHERE nome = 'IngestaoSucesso' AND tabela IS NOT NULL
GROUP BY ambiente, tabela
