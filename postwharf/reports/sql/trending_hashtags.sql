WITH counts AS (
    SELECT date_trunc('hour', created_at) AS hour_start, hashtag, count(DISTINCT tweet_id) AS num_tweets
    FROM (SELECT tweet_id, created_at, unnest({{hashtag_list}}) AS hashtag FROM ({{current_posts}}))
    GROUP BY ALL
), compared AS (
    SELECT counts.*, coalesce(earlier.num_tweets, 0) AS previous_tweets
    FROM counts
    LEFT JOIN counts AS earlier
        ON earlier.hashtag = counts.hashtag AND earlier.hour_start = counts.hour_start - INTERVAL 1 HOUR
)
SELECT hour_start,
       (row_number() OVER (PARTITION BY hour_start ORDER BY num_tweets - previous_tweets DESC, hashtag))::INT AS trend_rank,
       hashtag, num_tweets, previous_tweets
FROM compared
WHERE num_tweets > previous_tweets
QUALIFY trend_rank <= 10
