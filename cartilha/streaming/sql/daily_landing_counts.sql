-- One run for each UTC day with messages, and an idle one at the end.
WITH dated AS (
    SELECT make_timestamp(epoch_us(recebido_em))::DATE AS dia,
           evento_id IS NOT NULL AS is_valid,
           row_number() OVER (PARTITION BY ano, uf, data, evento_id ORDER BY recebido_em) = 1 AS is_first
    FROM mensagens LEFT JOIN ${parse_events} USING (seq)
),
days AS (
    SELECT dia, count(*) AS enviados, count(*) FILTER (is_valid) AS processados,
           count(*) FILTER (is_valid AND is_first) AS added
    FROM dated GROUP BY dia
    UNION ALL
    SELECT NULL, 0, 0, 0
)
SELECT row_number() OVER (ORDER BY dia NULLS LAST) AS execucao, dia, enviados, processados,
       enviados - processados AS erros,
       if(enviados = 0, 0, processados / enviados * 100) AS taxa_processamento,
       (sum(added) OVER (ORDER BY dia NULLS LAST))::BIGINT AS armazenados
FROM days
