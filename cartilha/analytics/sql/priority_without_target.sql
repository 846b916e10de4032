SELECT id_municipio,
       row_number() OVER (ORDER BY taxa, populacao DESC, id_municipio) AS prioridade,
       nome, populacao, ano, taxa
FROM (
    SELECT id_municipio FROM municipio WHERE id_municipio IS NOT NULL
    EXCEPT SELECT id_municipio FROM meta_municipio
)
LEFT JOIN (FROM ${municipal_rates} QUALIFY ano = max(ano) OVER (PARTITION BY id_municipio))
    USING (id_municipio)
LEFT JOIN municipio_perfil USING (id_municipio)
