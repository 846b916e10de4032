SELECT ano, id_municipio, cod_uf, taxa,
       rank() OVER (PARTITION BY ano ORDER BY taxa DESC) AS ranking_nacional,
       rank() OVER (PARTITION BY ano, cod_uf ORDER BY taxa DESC) AS ranking_estadual,
       row_number() OVER (PARTITION BY ano ORDER BY taxa DESC, id_municipio) AS posicao
FROM ${municipal_rates}
