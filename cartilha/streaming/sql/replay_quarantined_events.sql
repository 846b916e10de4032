WITH repaired AS (
    SELECT seq, try_cast(event ->> '/dados/ano' AS BIGINT) AS ano, sigla_uf AS uf,
           (event ->> '/timestamp')[:10] AS data, event ->> '/evento_id' AS evento_id
    FROM ${judged_messages}
    WHERE motivo = 'sigla_uf' AND has_year AND sigla_uf IS NOT NULL
      AND (event ->> '/dados/sigla_uf') IS NULL
)
SELECT *, seq = max(seq) OVER (PARTITION BY ano, uf, data, evento_id) AS vigente
FROM (FROM repaired UNION ALL SELECT seq, ano, uf, data, evento_id FROM ${parse_events})
QUALIFY seq IN (SELECT seq FROM repaired)
