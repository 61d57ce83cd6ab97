WITH ${contributions},
${stop_words}
SELECT
    contribution_id, list_filter(words, lambda word: NOT list_contains(listed, word)) AS tokens,
    (len(words) - len(tokens))::INT AS n_removed
FROM
    (SELECT contribution_id, ${token_list} AS words FROM normalized_contributions WHERE text IS NOT NULL),
    (SELECT list(token) AS listed FROM stop_words)
