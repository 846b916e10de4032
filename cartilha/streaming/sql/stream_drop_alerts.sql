SELECT seq, ano, uf, rede,
       lag(seq) OVER series AS seq_anterior,
       lag(taxa_alfabetizacao) OVER series AS taxa_anterior,
       taxa_alfabetizacao AS taxa,
       taxa_anterior - taxa AS queda
FROM ${parse_events}
WHERE rede IS NOT NULL AND taxa_alfabetizacao IS NOT NULL
  AND seq IN (SELECT min(seq) FROM mensagens GROUP BY body)
WINDOW series AS (PARTITION BY ano, uf, rede ORDER BY seq)
QUALIFY queda >= 19
