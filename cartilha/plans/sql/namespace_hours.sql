-- Every hour from a namespace's first point to its last.
SELECT ambiente,
       to_timestamp(unnest(generate_series(epoch(min(hora))::BIGINT, epoch(max(hora))::BIGINT, 3600)))
           AS hora
FROM ${dated_points}
GROUP BY ambiente
