-- State results with standard networks and numbers, each distinct row once.
SELECT DISTINCT * REPLACE (coalesce(${network_labels}[rede::VARCHAR], rede::VARCHAR) AS rede)
FROM (WITH raw AS (FROM uf) FROM ${typed_results})
