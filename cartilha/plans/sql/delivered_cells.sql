-- One row per archived record and header column, with its text or null.
WITH split AS (
    SELECT id_linha, tabela, data_entrega,
           generate_subscripts(string_split(cabecalho, ','), 1) AS posicao,
           unnest(string_split(cabecalho, ',')) AS coluna,
           unnest(regexp_extract_all(linha || ',', '("(?:[^"]|"")*"|[^,]*),', 1)) AS field
    FROM entregas_csv
),
unquoted AS (
    SELECT *, if(field LIKE '"%', replace(field[2:-2], '""', '"'), field) AS plain FROM split
)
SELECT id_linha, tabela, data_entrega, posicao, coluna,
       if(plain IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'nan'), NULL, plain) AS valor,
       if(regexp_full_match(valor, ' *[+-]?\d+ *'), try_cast(valor AS BIGINT), NULL) AS whole,
       if(regexp_full_match(valor, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
          AND isfinite(try_cast(valor AS DOUBLE)), try_cast(valor AS DOUBLE), NULL) AS number
FROM unquoted
