SELECT lote_id, count(*) AS recebidos, count(*) - count(motivo) AS processados,
       count(motivo) AS erros, max(recebido_em) AS concluido_em
FROM ${judged_messages}
GROUP BY lote_id
