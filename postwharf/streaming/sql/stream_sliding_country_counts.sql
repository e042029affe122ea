SELECT time_bucket(INTERVAL 5 MINUTE, created_at) - to_minutes(back) AS window_start, country,
       count(DISTINCT tweet_id) AS num_tweets
FROM (SELECT tweet_id, created_at, {{padded_words}} AS words, unnest(range(0, 60, 5)) AS back FROM ({{valid_lines}}))
JOIN ({{countries}}) ON contains(words, ' ' || country || ' ')
GROUP BY ALL
