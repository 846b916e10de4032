WITH hours AS (
    SELECT *, epoch(hora) - epoch(lag(hora) OVER (PARTITION BY ambiente, alarme ORDER BY hora)) AS pause
    FROM ${stream_alarms} WHERE estado = 'ALARM'
),
numbered AS (
    SELECT *, count(*) FILTER (pause > 3600) OVER (PARTITION BY ambiente, alarme ORDER BY hora) AS episode
    FROM hours
)
SELECT ambiente, alarme, min(hora) AS inicio, to_timestamp(epoch(max(hora)) + 3600) AS fim,
       count(*) AS horas, sum(pontos)::BIGINT AS pontos
FROM numbered
GROUP BY ambiente, alarme, episode
