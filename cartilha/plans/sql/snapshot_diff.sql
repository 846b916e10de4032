WITH compared AS (
    SELECT *, lag(held) OVER dates AS held_before, lag(rate) OVER dates AS taxa_anterior
    FROM ${delivered_rates}
    WINDOW dates AS (PARTITION BY ano, id_municipio, rede ORDER BY data_entrega)
)
SELECT data_entrega, ano, id_municipio, rede,
       CASE WHEN held AND NOT held_before THEN 'incluido'
            WHEN held_before AND NOT held THEN 'removido'
            WHEN held AND held_before AND rate IS DISTINCT FROM taxa_anterior THEN 'alterado'
       END AS mudanca,
       taxa_anterior, rate AS taxa_nova
FROM compared
WHERE mudanca IS NOT NULL
