WITH orphans(verificacao, id) AS (
    SELECT 'integridade_aluno_municipio', id_municipio::VARCHAR
    FROM (SELECT id_municipio FROM aluno EXCEPT SELECT id_municipio FROM municipio)
    UNION ALL
    SELECT 'integridade_perfil', id_municipio::VARCHAR
    FROM (SELECT id_municipio FROM municipio EXCEPT SELECT id_municipio FROM municipio_perfil)
),
findings(verificacao, coluna, violacoes, exemplos) AS (
    SELECT 'meta_municipio_completude',
           unnest(['ano', 'id_municipio', 'rede', 'meta_alfabetizacao_2030']),
           count(*) - unnest([count(ano), count(id_municipio), count(rede), count(meta_alfabetizacao_2030)]),
           NULL
    FROM meta_municipio
    UNION ALL
    SELECT 'meta_municipio_duplicidade', '*', count(*) - count(DISTINCT (ano, id_municipio, rede)), NULL
    FROM meta_municipio
    UNION ALL
    SELECT 'meta_uf_duplicidade', '*', count(*) - count(DISTINCT (ano, sigla_uf, rede)), NULL FROM meta_uf
    UNION ALL
    SELECT 'aluno_completude',
           unnest(['id_municipio', 'id_escola', 'rede', 'presenca']),
           count(*) - unnest([count(id_municipio), count(id_escola), count(rede), count(presenca)]),
           NULL
    FROM aluno
    UNION ALL
    SELECT 'aluno_duplicidade', '*', count(*) - count(DISTINCT id_aluno), NULL FROM aluno
    UNION ALL
    SELECT 'aluno_consistencia', 'proficiencia',
           count(*) FILTER (NOT isnan(proficiencia) AND proficiencia NOT BETWEEN 500 AND 1000), NULL
    FROM aluno
    UNION ALL
    SELECT name, '*', count(verificacao), coalesce(array_to_string(min(id, 5), ','), '')
    FROM (VALUES ('integridade_aluno_municipio'), ('integridade_perfil')) AS links(name)
    LEFT JOIN orphans ON name = verificacao
    GROUP BY name
)
SELECT *, violacoes = 0 AS passou FROM findings
