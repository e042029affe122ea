WITH counts AS (
    SELECT post_date, token, count(DISTINCT tweet_id) AS num_tweets, count(*) AS occurrences
    FROM (
        SELECT tweet_id, created_at::DATE AS post_date, unnest(string_split(lower(text), ' ')) AS token
        FROM ({{current_posts}})
    )
    WHERE token <> ''
    GROUP BY ALL
)
SELECT post_date, (row_number() OVER (PARTITION BY post_date ORDER BY num_tweets DESC, token))::INT AS token_rank,
       token, num_tweets, occurrences
FROM counts
QUALIFY token_rank <= 100
