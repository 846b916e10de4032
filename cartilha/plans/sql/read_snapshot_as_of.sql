WITH snapshots AS (
    SELECT tabela, data_entrega AS ingestao_date, count(*) AS registros,
           avg(numbers['taxa_alfabetizacao']) AS taxa_media
    FROM ${delivered_records} GROUP BY ALL
),
asked AS (
    SELECT DISTINCT ingestao_date AS data_pedida,
           unnest(['uf', 'meta_uf', 'municipio', 'meta_municipio']) AS tabela
    FROM snapshots
)
SELECT data_pedida, asked.tabela, ingestao_date, data_pedida - ingestao_date AS idade_dias,
       registros, taxa_media
FROM asked ASOF LEFT JOIN snapshots ON asked.tabela = snapshots.tabela AND data_pedida >= ingestao_date
