WITH marked AS (
    SELECT *, created_at > lag(created_at) OVER (PARTITION BY author_id ORDER BY created_at) + INTERVAL 30 MINUTE AS opens
    FROM ({{current_posts}})
    WHERE author_id IS NOT NULL
)
SELECT author_id, min(created_at) AS session_start, max(created_at) AS session_end, count(*) AS num_tweets,
       sum(engagement)::BIGINT AS engagement
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY author_id ORDER BY created_at) AS session_no FROM marked)
GROUP BY author_id, session_no
