WITH means AS (
    SELECT ano, proficiencia,
           avg(proficiencia) OVER (PARTITION BY ano) AS nation,
           avg(proficiencia) OVER (PARTITION BY ano, cod_uf) AS state,
           avg(proficiencia) OVER (PARTITION BY ano, id_municipio) AS town,
           avg(proficiencia) OVER (PARTITION BY ano, id_municipio, id_escola) AS school
    FROM ${scored_pupils} WHERE id_municipio IS NOT NULL AND id_escola IS NOT NULL
),
parts AS (
    SELECT ano, unnest(['estado', 'municipio', 'escola', 'aluno']) AS nivel,
           unnest([avg((state - nation) ^ 2), avg((town - state) ^ 2),
                   avg((school - town) ^ 2), avg((proficiencia - school) ^ 2)]) AS variancia
    FROM means GROUP BY ano
)
SELECT *, variancia / nullif(sum(variancia) OVER (PARTITION BY ano), 0) * 100 AS percentual FROM parts
