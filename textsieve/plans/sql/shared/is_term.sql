token <> '' AND token NOT IN (SELECT token FROM stop_words)
