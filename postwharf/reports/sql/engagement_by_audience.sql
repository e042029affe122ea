WITH posts AS (
    SELECT verified, author_followers_count AS followers, {{engagement}} AS engagement
    FROM staged_posts
    WHERE tweet_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY tweet_id
        ORDER BY like_count DESC, reply_count DESC, quote_count DESC, author_followers_count DESC, verified DESC
    ) = 1
)
SELECT verified, CASE WHEN followers < 1 THEN 0 ELSE pow(10, floor(log10(followers)))::BIGINT END AS follower_band,
       count(*) AS num_tweets, avg(engagement) AS mean_engagement, median(engagement) AS median_engagement,
       count(*) FILTER (engagement = 0) AS silent_tweets
FROM posts
GROUP BY ALL
