-- One row per staged post: the version with the highest counters.
SELECT tweet_id, author_id, text, created_at, like_count, reply_count, quote_count, {{hour_key}},
       {{engagement}} AS engagement
FROM staged_posts
WHERE tweet_id IS NOT NULL AND created_at IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY tweet_id
    ORDER BY like_count DESC, reply_count DESC, quote_count DESC, text DESC, created_at DESC, author_id DESC
) = 1
