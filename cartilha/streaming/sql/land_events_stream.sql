-- An event is stored on one line, so the line breaks between its members become spaces.
SELECT ano, uf, data, evento_id, seq, translate(body, chr(10) || chr(13), '  ') AS evento
FROM ${current_events} JOIN mensagens USING (seq)
