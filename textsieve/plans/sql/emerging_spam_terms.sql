WITH ${contributions},
${stop_words},
spam AS (
    SELECT DISTINCT week_start >= DATE '2025-02-03' AS is_current, text
    FROM clean_contributions
    WHERE label = 1
),
terms AS (
    SELECT
        token AS term,
        count(*) FILTER (NOT is_current) AS previous_df, count(*) FILTER (is_current) AS current_df
    FROM (SELECT is_current, unnest(list_distinct(string_split(text, ' '))) AS token FROM spam)
    WHERE ${is_term}
    GROUP BY token
)
SELECT
    term, row_number() OVER (ORDER BY (current_df + 1) / (previous_df + 1) DESC, term)::INT AS rank,
    previous_df, current_df,
    ln((current_df + 1) / (SELECT count(*) + 2 FROM spam WHERE is_current))
        - ln((previous_df + 1) / (SELECT count(*) + 2 FROM spam WHERE NOT is_current)) AS log_ratio
FROM terms
WHERE current_df >= 2
QUALIFY rank <= 20
