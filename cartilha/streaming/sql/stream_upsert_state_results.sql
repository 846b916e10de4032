WITH streamed AS (
    SELECT ano, uf AS sigla_uf, rede, taxa_alfabetizacao, 'fluxo' AS origem, seq
    FROM ${parse_events}
    WHERE momento IS NOT NULL AND rede IS NOT NULL AND taxa_alfabetizacao IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ano, uf, rede ORDER BY momento DESC, seq DESC) = 1
)
FROM streamed
UNION ALL
SELECT ano, sigla_uf, rede, max(taxa_alfabetizacao), 'lote', NULL
FROM ${clean_state_results} ANTI JOIN streamed USING (ano, sigla_uf, rede)
WHERE sigla_uf IS NOT NULL AND rede IS NOT NULL
GROUP BY ano, sigla_uf, rede
