-- The best staged profile of each author and hour.
SELECT author_id, author_username, verified, author_followers_count, author_following_count, {{hour_key}}
FROM staged_posts
WHERE tweet_id IS NOT NULL AND created_at IS NOT NULL AND author_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY author_id, date_trunc('hour', created_at) ORDER BY {{snapshot_order}}) = 1
