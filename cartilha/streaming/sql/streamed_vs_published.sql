SELECT *, taxa_fluxo - taxa_lote AS diferenca
FROM (
    SELECT ano, uf AS sigla_uf, rede, count(*) AS eventos,
           sum(taxa_alfabetizacao * total_alunos_avaliados) / sum(total_alunos_avaliados) AS taxa_fluxo
    FROM ${current_events}
    WHERE rede IS NOT NULL AND taxa_alfabetizacao IS NOT NULL AND total_alunos_avaliados > 0
    GROUP BY ALL
)
LEFT JOIN (
    SELECT ano, sigla_uf, rede, max(taxa_alfabetizacao) AS taxa_lote
    FROM ${clean_state_results} WHERE taxa_alfabetizacao BETWEEN 0 AND 100 GROUP BY ALL
) USING (ano, sigla_uf, rede)
