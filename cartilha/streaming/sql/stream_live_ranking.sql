WITH rates AS (
    SELECT ano, uf, count(*) AS eventos,
           sum(taxa_alfabetizacao * total_alunos_avaliados) / sum(total_alunos_avaliados) AS taxa
    FROM ${current_events}
    WHERE taxa_alfabetizacao IS NOT NULL AND total_alunos_avaliados > 0
    GROUP BY ano, uf
),
targets AS (
    SELECT ano, sigla_uf AS uf, max(meta_alfabetizacao_2030) AS meta_2030
    FROM ${clean_state_targets} WHERE rede = 'Total' GROUP BY ALL
)
SELECT *, rank() OVER (PARTITION BY ano ORDER BY round(taxa, 10) DESC) AS ranking,
       CASE WHEN meta_2030 - taxa <= 0 THEN 'Meta atingida'
            WHEN meta_2030 - taxa > 40 THEN 'Crítico'
            WHEN meta_2030 - taxa > 20 THEN 'Em risco'
            ELSE 'No caminho' END AS situacao
FROM rates LEFT JOIN targets USING (ano, uf)
