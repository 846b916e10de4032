WITH typed AS (
    SELECT tabela, data_entrega, coluna, posicao,
           CASE WHEN count(valor) > 0 AND count(whole) = count(valor) THEN 'bigint'
                WHEN count(number) = count(valor) THEN 'double'
                ELSE 'string' END AS tipo,
           count(*) - count(valor) AS nulos,
           dense_rank() OVER (PARTITION BY tabela ORDER BY data_entrega) AS edition
    FROM ${delivered_cells}
    GROUP BY tabela, data_entrega, coluna, posicao
)
SELECT this.* EXCLUDE (edition),
       CASE WHEN this.edition = 1 THEN 'primeira'
            WHEN earlier.tipo IS NULL THEN 'nova'
            WHEN earlier.tipo <> this.tipo THEN 'tipo'
            ELSE 'igual' END AS mudanca
FROM typed this
LEFT JOIN typed earlier
  ON earlier.tabela = this.tabela AND earlier.coluna = this.coluna AND earlier.edition = this.edition - 1
