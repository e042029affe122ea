WITH staged AS (
    SELECT tweet_id, author_id, text, created_at, like_count, reply_count, quote_count FROM staged_posts
), held AS (
    SELECT tweet_id, author_id, text, created_at, like_count, reply_count, quote_count FROM stored_posts
), counts AS (
    SELECT tweet_id, count(*) FILTER (side = 'staged') AS only_staged, count(*) FILTER (side = 'stored') AS only_stored,
           count(*) FILTER (side = 'both') AS in_both
    FROM (
        SELECT tweet_id, 'staged' AS side FROM (FROM staged EXCEPT FROM held)
        UNION ALL SELECT tweet_id, 'stored' FROM (FROM held EXCEPT FROM staged)
        UNION ALL SELECT tweet_id, 'both' FROM (FROM held INTERSECT FROM staged)
    )
    GROUP BY tweet_id
)
SELECT tweet_id,
       CASE WHEN only_stored + in_both = 0 THEN 'not_stored' WHEN only_staged + in_both = 0 THEN 'not_staged'
            ELSE 'different' END AS status,
       only_staged, only_stored, in_both
FROM counts
WHERE tweet_id IS NOT NULL AND only_staged + only_stored > 0
