WITH volumes AS (
    SELECT author_id, count(DISTINCT tweet_id) AS num_tweets
    FROM staged_posts
    WHERE tweet_id IS NOT NULL AND author_id IS NOT NULL
    GROUP BY author_id
)
SELECT *, row_number() OVER in_order AS author_rank, num_tweets / sum(num_tweets) OVER () AS voice_share,
       sum(num_tweets) OVER in_order / sum(num_tweets) OVER () AS cumulative_share
FROM volumes
WINDOW in_order AS (ORDER BY num_tweets DESC, author_id)
