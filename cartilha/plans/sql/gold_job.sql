SELECT conjunto, DATE '2026-08-11' AS geracao_date, chave, ano, valor, rotulo
FROM (
    SELECT 'ranking_estados', sigla_uf, ano, ranking_nacional::DOUBLE, situacao_meta_2030
    FROM ${state_ranking}
    UNION ALL
    SELECT 'evolucao_temporal', sigla_uf, 2024, variacao_pontos, tendencia FROM ${state_evolution}
    UNION ALL
    SELECT 'analise_municipal', cod_uf, 2024, pct_municipios_criticos, NULL FROM ${municipal_summary}
) AS gold(conjunto, chave, ano, valor, rotulo)
