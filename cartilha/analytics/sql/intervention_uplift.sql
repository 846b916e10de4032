WITH pupils AS (
    SELECT ano, coalesce(estados.regiao, '?') AS regiao, proficiencia, taxa < 40 AS reached,
           unnest([0, 5, 10, 20, 40])::BIGINT AS ganho
    FROM ${scored_pupils}
    LEFT JOIN estados USING (cod_uf)
    LEFT JOIN ${municipal_rates} USING (ano, id_municipio)
    WHERE id_municipio IS NOT NULL
)
SELECT ano, regiao, ganho, count(*) AS avaliados, count(*) FILTER (reached) AS alcancados,
       count(*) FILTER (proficiencia >= 743 - if(reached, ganho, 0)) AS alfabetizados,
       alfabetizados / avaliados * 100 AS taxa
FROM pupils
GROUP BY ano, regiao, ganho
