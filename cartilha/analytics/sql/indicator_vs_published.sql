WITH computed AS (
    SELECT ano, id_municipio, count(*) AS scored, avg(literate::INT) * 100 AS taxa_calculada
    FROM ${scored_pupils} WHERE id_municipio IS NOT NULL GROUP BY ALL
)
SELECT ano, id_municipio, coalesce(scored, 0) AS avaliados, taxa_calculada, taxa AS taxa_publicada,
       CASE WHEN taxa IS NULL THEN 'so_alunos' WHEN scored IS NULL THEN 'so_publicada' ELSE 'ambas'
       END AS situacao
FROM computed FULL JOIN ${municipal_rates} USING (ano, id_municipio)
WHERE ano IN (SELECT ano FROM aluno)
