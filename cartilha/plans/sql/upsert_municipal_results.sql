SELECT ano, id_municipio, rede, taxa_alfabetizacao, media_portugues,
       min(data_entrega) OVER same_key AS primeira_entrega,
       data_entrega AS ultima_entrega
FROM ${scan_csv_gzip}
WHERE ano IS NOT NULL AND id_municipio IS NOT NULL AND rede IS NOT NULL
WINDOW same_key AS (PARTITION BY ano, id_municipio, rede)
QUALIFY 1 = row_number() OVER (
    same_key ORDER BY data_entrega DESC, taxa_alfabetizacao DESC, media_portugues DESC
)
