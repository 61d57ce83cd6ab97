SELECT doc_id, tokens, len(tokens)::INT AS n_tokens
FROM (
    SELECT doc_id, ${token_list} AS tokens
    FROM (SELECT doc_id, ${lowered_text} AS text FROM documents WHERE text IS NOT NULL)
)
