WITH posts AS (
    SELECT tweet_id, date_trunc('hour', min(created_at)) AS hour_start
    FROM staged_posts
    WHERE tweet_id IS NOT NULL AND created_at IS NOT NULL
    GROUP BY tweet_id
), series AS (
    SELECT hour_start, count(tweet_id) AS num_tweets
    FROM (SELECT unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start FROM posts)
    LEFT JOIN posts USING (hour_start)
    GROUP BY hour_start
)
SELECT *, (sum(num_tweets) OVER (ORDER BY hour_start))::BIGINT AS running_total,
       avg(num_tweets) OVER (ORDER BY hour_start ROWS 23 PRECEDING) AS moving_average,
       num_tweets - lag(num_tweets, 24) OVER (ORDER BY hour_start) AS day_change
FROM series
