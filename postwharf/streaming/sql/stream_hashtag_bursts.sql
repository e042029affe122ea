WITH tag_uses AS (
    SELECT DISTINCT unnest({{hashtag_list}}) AS hashtag, tweet_id, created_at
    FROM staged_posts
    WHERE tweet_id IS NOT NULL AND created_at IS NOT NULL
), marked AS (
    SELECT *, created_at > lag(created_at) OVER (PARTITION BY hashtag ORDER BY created_at) + INTERVAL 30 MINUTE AS opens
    FROM tag_uses
)
SELECT hashtag, min(created_at) AS burst_start, max(created_at) AS burst_end, count(*) AS uses
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY hashtag ORDER BY created_at) AS burst FROM marked)
GROUP BY hashtag, burst
HAVING count(*) >= 3
