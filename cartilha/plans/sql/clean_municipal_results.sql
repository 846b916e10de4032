SELECT DISTINCT * REPLACE (
    id_municipio::VARCHAR AS id_municipio,
    coalesce(${network_labels}[rede::VARCHAR], rede::VARCHAR) AS rede
)
FROM ${typed_municipal_results}
