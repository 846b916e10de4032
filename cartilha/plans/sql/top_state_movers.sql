SELECT row_number() OVER (ORDER BY variacao_pontos DESC, sigla_uf, taxa_2023, taxa_2024) AS posicao,
       sigla_uf, taxa_2023, taxa_2024, variacao_pontos, tendencia
FROM ${state_evolution}
QUALIFY posicao <= 5
