-- One row per archived record, with its fields by name as `texts`, `wholes` and `numbers`.
SELECT *, wholes['ano'] AS ano, wholes['id_municipio'] AS id_municipio, wholes['rede'] AS rede
FROM (
    SELECT id_linha, tabela, data_entrega,
           map_from_entries(list((coluna, valor))) AS texts,
           map_from_entries(list((coluna, whole))) AS wholes,
           map_from_entries(list((coluna, number))) AS numbers
    FROM ${delivered_cells}
    GROUP BY ALL
)
