WITH bronze AS (
    SELECT *, if(tabela = 'uf', texts['sigla_uf'], id_municipio::VARCHAR) AS lugar,
           tabela IN ('uf', 'meta_uf', 'municipio', 'meta_municipio') AS registered
    FROM ${delivered_records}
),
checks(data_entrega, violations) AS (
    SELECT data_entrega,
           unnest([4 * count(*) - count(ano) - count(lugar) - count(rede)
                       - count(texts['taxa_alfabetizacao']),
                   count(*) - count(DISTINCT (ano, lugar, rede))])
    FROM bronze WHERE tabela IN ('uf', 'municipio') GROUP BY data_entrega, tabela
    UNION ALL
    SELECT data_entrega,
           count(*) FILTER (numbers['taxa_alfabetizacao'] NOT BETWEEN 0 AND 100)
           + count(*) FILTER (numbers['media_portugues'] NOT BETWEEN 500 AND 1000)
    FROM bronze WHERE tabela = 'uf' GROUP BY data_entrega
    UNION ALL
    SELECT data_entrega,
           4 * count(*) - count(ano) - count(lugar) - count(rede) - count(taxa_alfabetizacao)
    FROM ${delivered_silver} GROUP BY data_entrega, tabela
    UNION ALL
    SELECT data_entrega, count(*)
    FROM (
        SELECT data_entrega, id_municipio FROM bronze WHERE tabela = 'municipio'
        EXCEPT
        SELECT data_entrega, id_municipio FROM bronze WHERE tabela = 'meta_municipio'
    )
    GROUP BY data_entrega
),
loads AS (
    SELECT data_entrega,
           count(DISTINCT tabela) FILTER (registered) AS tabelas_ingeridas,
           count(*) FILTER (registered) AS registros
    FROM bronze GROUP BY data_entrega
),
reports AS (
    SELECT data_entrega, 4 AS tabelas_ingeridas, 8::BIGINT AS checks_total,
           count(*) FILTER (violations > 0) AS checks_falhos, sum(violations)::BIGINT AS violacoes
    FROM checks GROUP BY data_entrega
)
SELECT *,
       if(tabelas_ingeridas < 4, 'ALARM', 'OK') AS alarme_ingestao,
       if(checks_falhos >= 1, 'ALARM', 'OK') AS alarme_qualidade
FROM loads LEFT JOIN reports USING (data_entrega, tabelas_ingeridas)
