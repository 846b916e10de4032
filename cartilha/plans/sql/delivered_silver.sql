-- The silver rows of every delivery; `lugar` is the state or the municipality.
WITH results AS (
    SELECT DISTINCT * REPLACE (coalesce(${network_labels}[rede::VARCHAR], rede::VARCHAR) AS rede)
    FROM (WITH raw AS (FROM ${delivered_results} WHERE tabela IN ('uf', 'municipio')) FROM ${typed_results})
),
targets AS (
    SELECT DISTINCT * REPLACE (coalesce(${network_labels}[rede], rede) AS rede)
    FROM (WITH raw AS (FROM ${delivered_targets} WHERE tabela LIKE 'meta%') FROM ${typed_targets})
)
SELECT r.tabela, r.data_entrega, r.ano, r.rede, r.taxa_alfabetizacao,
       if(r.tabela = 'uf', r.sigla_uf, r.id_municipio::VARCHAR) AS lugar,
       t.meta_alfabetizacao_2030 - r.taxa_alfabetizacao AS distancia_meta_2030
FROM results r
LEFT JOIN targets t
  ON t.tabela = 'meta_' || r.tabela AND t.data_entrega = r.data_entrega AND t.ano = r.ano
 AND t.sigla_uf IS NOT DISTINCT FROM r.sigla_uf
 AND t.id_municipio IS NOT DISTINCT FROM r.id_municipio
 AND t.rede IS NOT DISTINCT FROM r.rede
