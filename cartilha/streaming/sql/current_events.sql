-- The last delivery of every event.
FROM ${parse_events}
QUALIFY seq = max(seq) OVER (PARTITION BY ano, uf, data, evento_id)
