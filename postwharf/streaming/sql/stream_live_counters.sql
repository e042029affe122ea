SELECT time_bucket(INTERVAL 5 MINUTE, created_at) AS window_start, count(DISTINCT tweet_id) AS num_tweets,
       count(DISTINCT author_id) AS num_authors, count(DISTINCT tweet_id) FILTER (verified) AS num_verified
FROM ({{valid_lines}})
GROUP BY ALL
