-- From periods(period) and dated(period, text): every bucket's smoothed share in every period.
texts AS (SELECT text FROM dated),
${hashed_tokens},
period_tokens AS (
    SELECT period, bucket, sum(uses) AS in_bucket
    FROM (SELECT period, md5(text) AS text_id FROM dated) JOIN hashed_tokens USING (text_id)
    GROUP BY ALL
),
shares AS (
    SELECT
        period, bucket, coalesce(in_bucket, 0)::BIGINT AS bucket_tokens,
        sum(bucket_tokens) OVER (PARTITION BY period)::BIGINT AS tokens,
        (bucket_tokens + 1) / (tokens + 10000) AS share
    FROM (SELECT period, unnest(range(10000))::INT AS bucket FROM periods)
    LEFT JOIN period_tokens USING (period, bucket)
)
