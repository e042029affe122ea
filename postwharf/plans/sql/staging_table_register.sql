SELECT delivery, {{hour_key}}, count(*) AS visible_rows, count(DISTINCT tweet_id) AS num_tweets
FROM (
    SELECT 1 AS delivery, * FROM staged_posts WHERE landed_at < TIMESTAMPTZ '2024-01-01 00:00:00+00'
    UNION ALL
    SELECT 2, * FROM staged_posts
)
GROUP BY ALL
