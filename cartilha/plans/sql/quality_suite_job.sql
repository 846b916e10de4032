WITH required(verificacao, place, total, present) AS (
    SELECT 'bronze_uf_completude', 'sigla_uf', count(*),
           [count(ano), count(sigla_uf), count(rede), count(taxa_alfabetizacao)]
    FROM uf
    UNION ALL
    SELECT 'bronze_municipio_completude', 'id_municipio', count(*),
           [count(ano), count(id_municipio), count(rede), count(taxa_alfabetizacao)]
    FROM municipio
    UNION ALL
    SELECT 'silver_uf_completude', 'sigla_uf', count(*),
           [count(ano), count(sigla_uf), count(rede), count(taxa_alfabetizacao)]
    FROM ${silver_states}
    UNION ALL
    SELECT 'silver_municipio_completude', 'id_municipio', count(*),
           [count(ano), count(id_municipio), count(rede), count(taxa_alfabetizacao)]
    FROM ${silver_municipalities}
),
findings(verificacao, coluna, violacoes, total) AS (
    SELECT verificacao, unnest(['ano', place, 'rede', 'taxa_alfabetizacao']), total - unnest(present),
           nullif(total, 0)
    FROM required
    UNION ALL
    SELECT 'bronze_uf_duplicidade', '*', count(*) - count(DISTINCT (ano, sigla_uf, rede)), NULL FROM uf
    UNION ALL
    SELECT 'bronze_municipio_duplicidade', '*', count(*) - count(DISTINCT (ano, id_municipio, rede)), NULL
    FROM municipio
    UNION ALL
    SELECT 'bronze_uf_consistencia',
           unnest(['taxa_alfabetizacao', 'media_portugues']),
           unnest([count(*) FILTER (taxa_alfabetizacao NOT BETWEEN 0 AND 100),
                   count(*) FILTER (media_portugues NOT BETWEEN 500 AND 1000)]),
           NULL
    FROM (WITH raw AS (FROM uf) FROM ${typed_results})
    UNION ALL
    SELECT 'integridade_municipio_meta', '*', count(*), NULL
    FROM (SELECT id_municipio FROM municipio EXCEPT SELECT id_municipio FROM meta_municipio)
)
SELECT verificacao, coluna, violacoes,
       round_even(violacoes / total * 100 * 100, 0) / 100 AS percentual,
       violacoes = 0 AS passou
FROM findings
