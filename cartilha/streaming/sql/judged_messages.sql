-- Every message with its parsed `event`, and the reason if it cannot be stored.
-- DuckDB's parser accepts repeated names, NaN and trailing commas; the unit tests cover those.
SELECT *,
       CASE WHEN json_type(event) IS DISTINCT FROM 'OBJECT' THEN 'json'
            WHEN json_type(event, '/evento_id') IS DISTINCT FROM 'VARCHAR' THEN 'evento_id'
            WHEN json_type(event, '/timestamp') IS DISTINCT FROM 'VARCHAR' THEN 'timestamp'
            WHEN json_type(event, '/dados') IS DISTINCT FROM 'OBJECT' THEN 'dados'
            WHEN json_type(event, '/dados/sigla_uf') IS DISTINCT FROM 'VARCHAR' THEN 'sigla_uf'
            WHEN NOT has_year THEN 'ano'
       END AS motivo
FROM (
    SELECT *,
           if(json_valid(body), body, NULL)::JSON AS event,
           coalesce(regexp_full_match((event -> '/dados/ano')::VARCHAR, '-?\d+|"\d+"'), false) AS has_year
    FROM mensagens
)
