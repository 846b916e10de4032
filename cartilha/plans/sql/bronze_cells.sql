-- Every cell of the four bronze tables as text, with the number it spells.
-- Each column also has one row that is no cell, so that an empty table still lists its columns.
WITH cells AS (
    SELECT 'uf' AS tabela, *
    FROM (SELECT true AS is_cell, COLUMNS(*)::VARCHAR FROM uf
          UNION ALL BY NAME SELECT false AS is_cell)
    UNPIVOT INCLUDE NULLS (valor FOR coluna IN (COLUMNS(* EXCLUDE is_cell)))
    UNION ALL
    SELECT 'meta_uf' AS tabela, *
    FROM (SELECT true AS is_cell, COLUMNS(*)::VARCHAR FROM meta_uf
          UNION ALL BY NAME SELECT false AS is_cell)
    UNPIVOT INCLUDE NULLS (valor FOR coluna IN (COLUMNS(* EXCLUDE is_cell)))
    UNION ALL
    SELECT 'municipio' AS tabela, *
    FROM (SELECT true AS is_cell, COLUMNS(*)::VARCHAR FROM municipio
          UNION ALL BY NAME SELECT false AS is_cell)
    UNPIVOT INCLUDE NULLS (valor FOR coluna IN (COLUMNS(* EXCLUDE is_cell)))
    UNION ALL
    SELECT 'meta_municipio' AS tabela, *
    FROM (SELECT true AS is_cell, COLUMNS(*)::VARCHAR FROM meta_municipio
          UNION ALL BY NAME SELECT false AS is_cell)
    UNPIVOT INCLUDE NULLS (valor FOR coluna IN (COLUMNS(* EXCLUDE is_cell)))
)
SELECT tabela, coluna, is_cell,
       if(coluna LIKE 'proporcao%' AND valor LIKE '%nan', NULL, valor) AS valor,
       if(regexp_full_match(valor, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
          AND isfinite(try_cast(valor AS DOUBLE)), try_cast(valor AS DOUBLE), NULL) AS number
FROM cells
