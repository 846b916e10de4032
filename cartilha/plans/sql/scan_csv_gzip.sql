SELECT data_entrega, ano, id_municipio, wholes['serie'] AS serie, rede,
       numbers['taxa_alfabetizacao'] AS taxa_alfabetizacao,
       numbers['media_portugues'] AS media_portugues,
       numbers['proporcao_aluno_nivel_0'] AS proporcao_aluno_nivel_0,
       numbers['proporcao_aluno_nivel_1'] AS proporcao_aluno_nivel_1,
       numbers['proporcao_aluno_nivel_2'] AS proporcao_aluno_nivel_2,
       numbers['proporcao_aluno_nivel_3'] AS proporcao_aluno_nivel_3,
       numbers['proporcao_aluno_nivel_4'] AS proporcao_aluno_nivel_4,
       numbers['proporcao_aluno_nivel_5'] AS proporcao_aluno_nivel_5,
       texts['observacao'] AS observacao
FROM ${delivered_records}
WHERE tabela = 'municipio'
