SELECT ano, uf, data, evento_id,
       count(*) AS entregas, count(DISTINCT body) AS versoes,
       min(seq) AS primeiro_seq, max(seq) AS ultimo_seq,
       first(taxa_alfabetizacao ORDER BY seq) AS taxa_inicial,
       last(taxa_alfabetizacao ORDER BY seq) AS taxa_final
FROM ${parse_events} JOIN mensagens USING (seq)
GROUP BY ALL
HAVING count(*) > 1
