-- The archived records laid out like the target tables.
SELECT tabela, data_entrega, ano, texts['sigla_uf'] AS sigla_uf, id_municipio, texts['rede'] AS rede,
       texts['taxa_alfabetizacao'] AS taxa_alfabetizacao,
       texts['meta_alfabetizacao_2024'] AS meta_alfabetizacao_2024,
       texts['meta_alfabetizacao_2025'] AS meta_alfabetizacao_2025,
       texts['meta_alfabetizacao_2026'] AS meta_alfabetizacao_2026,
       texts['meta_alfabetizacao_2027'] AS meta_alfabetizacao_2027,
       texts['meta_alfabetizacao_2028'] AS meta_alfabetizacao_2028,
       texts['meta_alfabetizacao_2029'] AS meta_alfabetizacao_2029,
       texts['meta_alfabetizacao_2030'] AS meta_alfabetizacao_2030,
       texts['nivel_alfabetizacao'] AS nivel_alfabetizacao,
       texts['percentual_participacao'] AS percentual_participacao
FROM ${delivered_records}
