SELECT seq, motivo, body FROM ${judged_messages} WHERE motivo IS NOT NULL
