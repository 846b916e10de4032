SELECT to_timestamp((floor(epoch_us(recebido_em) / 900e6) - back) * 900) AS inicio,
       count(*) AS recebidos, count(*) - count(motivo) AS processados, count(motivo) AS erros,
       processados / recebidos * 100 AS taxa_processamento
FROM (SELECT recebido_em, motivo, unnest([0, 1, 2, 3]) AS back FROM ${judged_messages})
GROUP BY inicio
