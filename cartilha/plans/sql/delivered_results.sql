-- The archived records laid out like the result tables.
SELECT tabela, data_entrega, ano, texts['sigla_uf'] AS sigla_uf, id_municipio, rede,
       texts['serie'] AS serie,
       texts['taxa_alfabetizacao'] AS taxa_alfabetizacao,
       texts['media_portugues'] AS media_portugues,
       numbers['proporcao_aluno_nivel_0'] AS proporcao_aluno_nivel_0,
       numbers['proporcao_aluno_nivel_1'] AS proporcao_aluno_nivel_1,
       numbers['proporcao_aluno_nivel_2'] AS proporcao_aluno_nivel_2,
       numbers['proporcao_aluno_nivel_3'] AS proporcao_aluno_nivel_3,
       numbers['proporcao_aluno_nivel_4'] AS proporcao_aluno_nivel_4,
       numbers['proporcao_aluno_nivel_5'] AS proporcao_aluno_nivel_5,
       texts['observacao'] AS observacao
FROM ${delivered_records}
