WITH ${sources},
${contributions},
firsts AS (
    SELECT text, first(dataset_id ORDER BY submitted_at, contribution_id) AS first_dataset
    FROM clean_contributions
    GROUP BY text
),
own AS (SELECT dataset_id, text, max(label) AS own_label FROM clean_contributions GROUP BY ALL)
SELECT
    dataset_id,
    count(text) AS texts,
    count(label) AS known,
    count(*) FILTER (label <> own_label) AS contradicted,
    count(*) FILTER (label IS NULL AND first_dataset = dataset_id) AS new_texts,
    texts - known - new_texts AS seen_earlier
FROM (SELECT DISTINCT dataset_id FROM contributions)
LEFT JOIN own USING (dataset_id)
LEFT JOIN firsts USING (text)
LEFT JOIN source_corpus USING (text)
GROUP BY dataset_id
