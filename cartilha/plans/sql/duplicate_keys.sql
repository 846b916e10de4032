SELECT tabela, ano, entidade, rede,
       count(*) AS linhas, count(*) - 1 AS excedentes, count(DISTINCT whole_row) AS versoes
FROM (
    SELECT 'uf', ano, sigla_uf, rede::VARCHAR, t::VARCHAR FROM uf t
    UNION ALL SELECT 'meta_uf', ano, sigla_uf, rede, t::VARCHAR FROM meta_uf t
    UNION ALL SELECT 'municipio', ano, id_municipio, rede, t::VARCHAR FROM municipio t
    UNION ALL SELECT 'meta_municipio', ano, id_municipio, rede, t::VARCHAR FROM meta_municipio t
) AS bronze(tabela, ano, entidade, rede, whole_row)
GROUP BY ALL
HAVING count(*) > 1
