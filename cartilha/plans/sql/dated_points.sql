-- The metric points with their UTC hour and day, and their table dimension.
SELECT *,
       to_timestamp(floor(epoch_us(ts) / 3600e6) * 3600) AS hora,
       make_timestamp(epoch_us(ts))::DATE AS dia,
       list_filter(dimensoes, lambda d: d.nome = 'Tabela')[1].valor AS tabela
FROM metricas
