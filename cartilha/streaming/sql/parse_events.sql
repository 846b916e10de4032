SELECT seq,
       event ->> '/evento_id' AS evento_id,
       try_cast(event ->> '/dados/ano' AS BIGINT) AS ano,
       event ->> '/dados/sigla_uf' AS uf,
       stamp[:10] AS data,
       CASE WHEN regexp_full_match(stamp, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?')
            THEN try_cast(stamp || 'Z' AS TIMESTAMPTZ)
            WHEN regexp_full_match(stamp, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-][\d:]+)')
            THEN try_cast(stamp AS TIMESTAMPTZ)
       END AS momento,
       if(json_type(event, '/tipo') = 'VARCHAR', event ->> '/tipo', NULL) AS tipo,
       if(json_type(event, '/dados/rede') = 'VARCHAR', event ->> '/dados/rede', NULL) AS rede,
       try_cast((event -> '/dados/taxa_alfabetizacao') || '' AS DOUBLE) AS taxa_alfabetizacao,
       try_cast((event -> '/dados/media_portugues') || '' AS DOUBLE) AS media_portugues,
       if(json_type(event, '/dados/total_alunos_avaliados') LIKE '%BIGINT',
          try_cast(event ->> '/dados/total_alunos_avaliados' AS BIGINT), NULL) AS total_alunos_avaliados,
       if(json_type(event, '/dados/fonte') = 'VARCHAR', event ->> '/dados/fonte', NULL) AS fonte
FROM (SELECT *, event ->> '/timestamp' AS stamp FROM ${judged_messages} WHERE motivo IS NULL)
