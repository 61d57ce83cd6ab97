WITH ${inbox}
SELECT message_id, text, length(text)::INT AS n_chars FROM inbox
