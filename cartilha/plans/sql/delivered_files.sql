-- The ingestion report without the stored size, which depends on the writer.
WITH files AS (
    SELECT data_entrega, tabela, min(cabecalho) AS header, count(*) AS records
    FROM entregas_csv GROUP BY ALL
),
expected AS (
    SELECT DISTINCT data_entrega, unnest(['uf', 'meta_uf', 'municipio', 'meta_municipio']) AS tabela
    FROM files
)
SELECT data_entrega AS ingestao_date, tabela, header IS NOT NULL AS sucesso,
       coalesce(records, 0) AS registros,
       coalesce(len(string_split(header, ',')), 0) AS colunas,
       header AS nomes_colunas
FROM expected LEFT JOIN files USING (data_entrega, tabela)
