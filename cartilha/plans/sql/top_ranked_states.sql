SELECT row_number() OVER (ORDER BY ranking_nacional, sigla_uf, situacao_meta_2030) AS posicao,
       ranking_nacional, sigla_uf, taxa_alfabetizacao, situacao_meta_2030
FROM ${state_ranking}
WHERE ano = 2024
QUALIFY posicao <= 10
