WITH versions AS (
    SELECT tweet_id, author_id, text, created_at, like_count, reply_count, quote_count, true AS is_stored FROM stored_posts
    UNION ALL
    SELECT tweet_id, author_id, text, created_at, like_count, reply_count, quote_count, false FROM staged_posts
)
SELECT * EXCLUDE (is_stored), {{hour_key}},
       CASE WHEN is_stored THEN 'kept' WHEN bool_or(is_stored) OVER (PARTITION BY tweet_id) THEN 'updated'
            ELSE 'inserted' END AS merge_action
FROM versions
WHERE tweet_id IS NOT NULL AND created_at IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY tweet_id
    ORDER BY like_count DESC, reply_count DESC, quote_count DESC, text DESC, created_at DESC, author_id DESC, is_stored DESC
) = 1
