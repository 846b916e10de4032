-- State targets with standard networks and numbers, each distinct row once.
SELECT DISTINCT * REPLACE (coalesce(${network_labels}[rede], rede) AS rede)
FROM (WITH raw AS (FROM meta_uf) FROM ${typed_targets})
