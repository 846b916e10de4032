WITH falls AS (FROM ${municipal_evolution} WHERE taxa < taxa_anterior),
starts AS (FROM falls b ANTI JOIN falls a ON a.id_municipio = b.id_municipio AND a.ano = b.ano - 1),
latest AS (SELECT id_municipio, max(ano) AS last_year FROM ${municipal_rates} GROUP BY ALL)
SELECT f.id_municipio, s.ano - 1 AS ano_inicio, max(f.ano) AS ano_fim, count(*) AS quedas,
       s.taxa_anterior AS taxa_inicio, arg_max(f.taxa, f.ano) AS taxa_fim,
       max(f.ano) = max(last_year) AS em_curso
FROM falls f
ASOF JOIN starts s ON f.id_municipio = s.id_municipio AND f.ano >= s.ano
JOIN latest ON latest.id_municipio = f.id_municipio
GROUP BY ALL
HAVING count(*) >= 2
