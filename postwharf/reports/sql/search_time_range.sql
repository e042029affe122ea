WITH timed AS (
    SELECT *, date_trunc('day', max(landed_at) OVER ()) - INTERVAL 6 DAY + INTERVAL 23 HOUR AS opens FROM staged_posts
)
SELECT tweet_id, author_id, text, created_at, date_diff('hour', opens, created_at)::INT AS range_hour
FROM timed
WHERE created_at >= opens AND created_at < opens + INTERVAL 115 HOUR
