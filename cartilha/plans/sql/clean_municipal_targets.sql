SELECT DISTINCT * REPLACE (
    id_municipio::VARCHAR AS id_municipio,
    coalesce(${network_labels}[rede], rede) AS rede
)
FROM ${typed_municipal_targets}
