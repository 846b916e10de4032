SELECT id_aluno, ano, id_municipio, proficiencia,
       cume_dist() OVER (PARTITION BY ano ORDER BY proficiencia) * 100 AS percentil_nacional,
       if(id_municipio IS NULL, NULL,
          cume_dist() OVER (PARTITION BY ano, id_municipio ORDER BY proficiencia) * 100)
           AS percentil_municipal
FROM ${scored_pupils}
