-- Each pupil who sat the test and has a score on the scale, once.
SELECT DISTINCT *, left(id_municipio::VARCHAR, 2) AS cod_uf, proficiencia >= 743 AS literate
FROM aluno
WHERE presenca AND proficiencia BETWEEN 500 AND 1000 AND isfinite(proficiencia)
