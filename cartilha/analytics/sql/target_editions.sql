-- Each municipality's highest targets over all networks, per year of issue.
SELECT id_municipio, ano, max(COLUMNS('^meta_'))
FROM ${typed_municipal_targets}
WHERE rede IN ('5', 'Total')
GROUP BY ALL
