WITH earned AS (
    SELECT country, author_id, count(*) AS num_tweets, sum(engagement)::BIGINT AS engagement
    FROM ({{country_mentions}})
    WHERE author_id IS NOT NULL
    GROUP BY ALL
)
SELECT country, (row_number() OVER (PARTITION BY country ORDER BY engagement DESC, author_id))::INT AS author_rank,
       author_id, num_tweets, engagement
FROM earned
QUALIFY author_rank <= 10
