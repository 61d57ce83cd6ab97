WITH ${csv_files},
corpus AS (
    SELECT text, max(label) AS label
    FROM (SELECT ${normalized_text} AS text, ${label_class} AS label FROM csv_rows)
    WHERE length(text) > 10
    GROUP BY text
),
${holdout},
outcomes AS (SELECT ${cells}, ${accuracy} AS accuracy FROM holdout)
SELECT
    (SELECT count(*) FROM corpus) AS corpus_rows, (SELECT count(*) FROM training) AS train_rows,
    tn, fp, fn, tp, accuracy, ${weighted_f1} AS weighted_f1
FROM outcomes
