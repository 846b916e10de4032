SELECT ano, cod_uf,
       row_number() OVER (PARTITION BY ano, cod_uf ORDER BY taxa, id_municipio) AS posicao,
       id_municipio, nome, taxa, taxa < 40 AS critico
FROM ${municipal_rates} LEFT JOIN municipio_perfil USING (id_municipio)
QUALIFY posicao <= 10
