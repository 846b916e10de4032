WITH cleaned(tabela, counterpart, key) AS (
    SELECT 'uf', 'meta_uf', (ano, sigla_uf, rede) FROM ${clean_state_results}
    UNION ALL SELECT 'meta_uf', 'uf', (ano, sigla_uf, rede) FROM ${clean_state_targets}
    UNION ALL SELECT 'municipio', 'meta_municipio', (ano, id_municipio, rede) FROM ${clean_municipal_results}
    UNION ALL SELECT 'meta_municipio', 'municipio', (ano, id_municipio, rede) FROM ${clean_municipal_targets}
),
matched AS (
    FROM cleaned a SEMI JOIN cleaned b ON a.counterpart = b.tabela AND a.key IS NOT DISTINCT FROM b.key
),
sizes(tabela, lidos, gravados) AS (
    SELECT 'uf', count(*), (SELECT count(*) FROM ${silver_states}) FROM uf
    UNION ALL SELECT 'meta_uf', count(*), NULL FROM meta_uf
    UNION ALL SELECT 'municipio', count(*), (SELECT count(*) FROM ${silver_municipalities}) FROM municipio
    UNION ALL SELECT 'meta_municipio', count(*), NULL FROM meta_municipio
)
SELECT *, lidos - limpos AS duplicatas_removidas
FROM (
    SELECT *,
           (SELECT count(*) FROM cleaned WHERE tabela = sizes.tabela) AS limpos,
           (SELECT count(*) FROM matched WHERE tabela = sizes.tabela) AS com_par
    FROM sizes
)
