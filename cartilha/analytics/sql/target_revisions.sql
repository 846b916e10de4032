WITH readable AS (
    SELECT id_municipio, ano, meta_alfabetizacao_2030 AS meta_2030
    FROM ${target_editions} WHERE meta_2030 IS NOT NULL
)
SELECT b.*, a.ano AS ano_anterior, a.meta_2030 AS meta_anterior, b.meta_2030 - a.meta_2030 AS variacao
FROM readable b ASOF JOIN readable a ON b.id_municipio = a.id_municipio AND b.ano > a.ano
WHERE b.meta_2030 <> a.meta_2030
