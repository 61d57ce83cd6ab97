WITH labelled AS (SELECT doc_id, text, toxic AS label FROM documents JOIN labels USING (doc_id)),
corpus AS (
    SELECT text, max(label) AS label, min(doc_id) AS doc_id
    FROM (SELECT doc_id, ${normalized_text} AS text, ${label_class} AS label FROM labelled)
    WHERE length(text) > 10
    GROUP BY text
),
${holdout}
SELECT doc_id, label, prediction, margin FROM holdout
