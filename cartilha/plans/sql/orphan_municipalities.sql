SELECT id_municipio, 'sem_meta' AS lado, count(*) AS linhas, max(ano) AS ultimo_ano
FROM municipio r ANTI JOIN meta_municipio t ON r.id_municipio IS NOT DISTINCT FROM t.id_municipio
GROUP BY id_municipio
UNION ALL
SELECT id_municipio, 'sem_resultado', count(*), max(ano)
FROM meta_municipio t ANTI JOIN municipio r ON r.id_municipio IS NOT DISTINCT FROM t.id_municipio
GROUP BY id_municipio
