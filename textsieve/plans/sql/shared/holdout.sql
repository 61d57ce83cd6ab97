-- From corpus(text, label): its held-out texts with their scores.
unseen AS (SELECT * FROM corpus WHERE NOT ${is_training}),
${one_model},
holdout AS (FROM unseen JOIN scores USING (text))
