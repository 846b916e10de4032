SELECT ano, uf, data,
       sum(deliveries)::BIGINT AS entregas, count(*) AS eventos, entregas - eventos AS removidos,
       min(kept) AS menor_seq, max(kept) AS maior_seq
FROM (
    SELECT ano, uf, data, evento_id, count(*) AS deliveries, max(seq) AS kept
    FROM ${parse_events} GROUP BY ALL
)
GROUP BY ano, uf, data
