-- The mean is first cut to nine decimals, so that a tie does not hang on the order of its sum.
SELECT * REPLACE (round_even(round(taxa_media * 100, 7), 0) / 100 AS taxa_media),
       round_even(municipios_criticos / total_municipios * 100 * 100, 0) / 100
           AS pct_municipios_criticos
FROM ${municipal_statistics}
