-- The published messages without their body, whose spacing and escaping are free.
SELECT id_avaliacao,
       'evt_' || strftime(created, '%Y%m%d%H%M%S') || '_' || (1000 + (id_avaliacao % 9000 + 9000) % 9000)
           AS evento_id,
       replace(strftime(created, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '') AS carimbo,
       'novo_resultado_alfabetizacao' AS tipo_evento,
       sigla_uf
FROM (SELECT *, make_timestamp(epoch_us(criado_em)) AS created FROM avaliacoes)
WHERE sigla_uf IS NOT NULL
