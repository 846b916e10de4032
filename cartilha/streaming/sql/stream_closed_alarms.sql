WITH timed AS (
    SELECT *,
           to_timestamp(floor(epoch(ts) / 3600) * 3600) AS hora,
           max(epoch_us(ts)) OVER (PARTITION BY ambiente ORDER BY seq) >= epoch_us(hora) + 7200e6::BIGINT AS late,
           max(epoch_us(ts)) OVER (PARTITION BY ambiente) >= epoch_us(hora) + 7200e6::BIGINT AS fechada
    FROM metricas_recebidas
),
hours AS (
    SELECT ambiente, hora, fechada, nome = 'IngestaoSucesso' AS is_ingestion,
           count(*) FILTER (NOT late) AS pontos,
           count(*) FILTER (late) AS atrasados,
           if(is_ingestion, min(valor) FILTER (NOT late), sum(valor) FILTER (NOT late)) AS in_time,
           if(is_ingestion, min(valor) < 1, sum(valor) >= 1) AS would_breach
    FROM timed
    WHERE nome IN ('IngestaoSucesso', 'QualidadeChecksFalhos')
    GROUP BY ambiente, hora, fechada, nome
)
SELECT ambiente, if(is_ingestion, 'ingestao', 'qualidade') AS alarme, hora, pontos, atrasados,
       in_time AS valor,
       if(if(is_ingestion, in_time < 1, in_time >= 1), 'ALARM', 'OK') AS estado,
       fechada,
       estado = 'OK' AND would_breach AS alarme_perdido
FROM hours
