WITH ${inbox},
${latest_feedback},
${stop_words},
spam AS (SELECT week_start, text FROM inbox JOIN latest_feedback USING (message_id) WHERE label = 'spam'),
terms AS (
    SELECT week_start, token AS term, count(*) AS df
    FROM (SELECT week_start, unnest(list_distinct(string_split(text, ' '))) AS token FROM spam)
    WHERE ${is_term}
    GROUP BY ALL
),
growing AS (
    SELECT later.*, coalesce(earlier.df, 0) AS previous_df, (later.df + 1) / (previous_df + 1) AS growth
    FROM terms later
    LEFT JOIN terms earlier ON earlier.term = later.term AND earlier.week_start = later.week_start - 7
    WHERE later.df >= 2 AND later.week_start - 7 IN (SELECT week_start FROM spam)
)
SELECT
    week_start, term,
    row_number() OVER (PARTITION BY week_start ORDER BY growth DESC, term)::INT AS rank,
    df, previous_df, growth
FROM growing
QUALIFY rank <= 10
