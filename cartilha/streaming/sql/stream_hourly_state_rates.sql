SELECT uf, to_timestamp(floor(epoch_us(momento) / 3600e6) * 3600) AS hora,
       count(*) AS eventos,
       sum(total_alunos_avaliados)::BIGINT AS alunos,
       sum(taxa_alfabetizacao * total_alunos_avaliados) / alunos AS taxa_ponderada
FROM ${current_events}
WHERE momento IS NOT NULL AND taxa_alfabetizacao IS NOT NULL AND total_alunos_avaliados > 0
GROUP BY uf, hora
