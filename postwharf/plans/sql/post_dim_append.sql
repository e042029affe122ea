SELECT * FROM stored_posts
UNION ALL
SELECT DISTINCT tweet_id, author_id, text, created_at, like_count, reply_count, quote_count, {{hour_key}}
FROM staged_posts ANTI JOIN stored_posts USING (tweet_id)
