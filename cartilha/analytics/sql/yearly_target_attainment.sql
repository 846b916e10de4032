SELECT r.id_municipio, r.ano, taxa, t.ano AS ano_edicao,
       [meta_alfabetizacao_2024, meta_alfabetizacao_2025, meta_alfabetizacao_2026,
        meta_alfabetizacao_2027, meta_alfabetizacao_2028, meta_alfabetizacao_2029,
        meta_alfabetizacao_2030][r.ano - 2023] AS meta_ano,
       meta_alfabetizacao_2030 AS meta_2030,
       taxa >= meta_ano AS atingiu,
       if(meta_2030 IS NULL OR r.ano = 2030, NULL, greatest((meta_2030 - taxa) / (2030 - r.ano), 0))
           AS ritmo_necessario
FROM ${municipal_rates} r
ASOF LEFT JOIN ${target_editions} t ON r.id_municipio = t.id_municipio AND r.ano >= t.ano
WHERE r.ano BETWEEN 2024 AND 2030
