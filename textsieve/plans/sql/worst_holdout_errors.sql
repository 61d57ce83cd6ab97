WITH ${source_holdout}
SELECT
    text, label,
    row_number() OVER (PARTITION BY label ORDER BY round(abs(margin), 6) DESC, text)::INT AS rank,
    margin
FROM holdout
WHERE prediction <> label
QUALIFY rank <= 100
