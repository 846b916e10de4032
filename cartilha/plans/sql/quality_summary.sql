SELECT count(*) AS checks_total,
       count(*) FILTER (passed) AS checks_ok,
       checks_total - checks_ok AS checks_falhos,
       checks_ok / checks_total * 100 AS taxa_sucesso,
       coalesce(string_agg(verificacao, ',' ORDER BY verificacao) FILTER (NOT passed), '') AS falhas
FROM (SELECT verificacao, bool_and(passou) AS passed FROM ${quality_suite_job} GROUP BY verificacao)
