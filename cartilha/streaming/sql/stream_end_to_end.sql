SELECT coalesce(sent.sigla_uf, '*') AS uf,
       count(*) AS enviados, count(ano) AS processados, enviados - processados AS erros,
       count(DISTINCT (ano, sent.sigla_uf, evento_id)) FILTER (ano IS NOT NULL) AS armazenados,
       if(enviados = 0, 0, processados / enviados * 100) AS taxa_processamento
FROM ${message_headers} sent JOIN avaliacoes USING (id_avaliacao)
GROUP BY ROLLUP (sent.sigla_uf)
