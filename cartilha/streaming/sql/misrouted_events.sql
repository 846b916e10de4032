SELECT uf, sigla_uf AS atributo,
       CASE WHEN NOT is_known THEN 'uf_desconhecida' WHEN sigla_uf IS NULL THEN 'sem_atributo'
            ELSE 'divergente' END AS problema,
       count(*) AS mensagens, min(seq) AS exemplo_seq
FROM (SELECT *, uf IN (SELECT sigla_uf FROM estados) AS is_known FROM ${parse_events})
JOIN mensagens USING (seq)
WHERE NOT is_known OR uf IS DISTINCT FROM sigla_uf
GROUP BY ALL
