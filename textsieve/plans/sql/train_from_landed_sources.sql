WITH ${source_holdout},
outcomes AS (SELECT ${cells}, ${accuracy} AS accuracy FROM holdout),
areas AS (
    SELECT
        avg((sign(round(spam.margin, 9) - round(ham.margin, 9)) + 1) / 2) AS auc,
        avg((sign(round(spam.spam_score, 9) - round(ham.spam_score, 9)) + 1) / 2) AS auc_raw
    FROM holdout spam, holdout ham
    WHERE spam.label = 1 AND ham.label = 0
)
SELECT
    (SELECT count(*) FROM source_rows) AS rows_loaded, (SELECT count(*) FROM corpus) AS corpus_rows,
    tn, fp, fn, tp, accuracy, ${weighted_f1} AS weighted_f1, auc, auc_raw
FROM outcomes, areas
