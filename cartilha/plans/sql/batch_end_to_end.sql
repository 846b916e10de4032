WITH newest AS (
    SELECT data_entrega FROM entregas_csv
    WHERE tabela IN ('uf', 'meta_uf', 'municipio', 'meta_municipio')
    GROUP BY data_entrega HAVING count(DISTINCT tabela) = 4
    ORDER BY data_entrega DESC LIMIT 1
),
results AS (FROM ${delivered_results} SEMI JOIN newest USING (data_entrega)),
targets AS (FROM ${delivered_targets} SEMI JOIN newest USING (data_entrega)),
uf AS (FROM results WHERE tabela = 'uf'),
municipio AS (FROM results WHERE tabela = 'municipio'),
meta_uf AS (FROM targets WHERE tabela = 'meta_uf'),
meta_municipio AS (FROM targets WHERE tabela = 'meta_municipio')
SELECT * REPLACE ((FROM newest) AS geracao_date) FROM ${gold_job}
