WITH turns AS (
    FROM ${delivered_rates}
    QUALIFY (held, rate) IS DISTINCT FROM
            lag((held, rate)) OVER (PARTITION BY ano, id_municipio, rede ORDER BY data_entrega)
)
SELECT ano, id_municipio, rede,
       count(*) FILTER (held) OVER dates AS versao,
       rate AS taxa_alfabetizacao,
       data_entrega AS valido_de,
       lead(data_entrega) OVER dates AS valido_ate
FROM turns
WINDOW dates AS (PARTITION BY ano, id_municipio, rede ORDER BY data_entrega)
QUALIFY held
