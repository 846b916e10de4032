SELECT uf, make_timestamp(epoch_us(recebido_em))::DATE AS dia,
       count(*) AS mensagens,
       count(*) FILTER (delay IS NULL) AS sem_horario,
       count(*) FILTER (delay < 0) AS adiantadas,
       count(*) FILTER (delay BETWEEN 0 AND 60) AS ate_1min,
       count(*) FILTER (delay > 60 AND delay <= 3600) AS ate_1h,
       count(*) FILTER (delay > 3600 AND delay <= 86400) AS ate_1dia,
       count(*) FILTER (delay > 86400) AS mais_1dia
FROM (
    SELECT *, (epoch_us(recebido_em) - epoch_us(momento)) / 1e6 AS delay
    FROM ${parse_events} JOIN mensagens USING (seq)
)
GROUP BY ALL
