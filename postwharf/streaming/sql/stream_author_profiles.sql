SELECT author_id,
       first(author_username ORDER BY landed_at DESC, author_username DESC)
           FILTER (author_username IS NOT NULL) AS author_username,
       first(verified ORDER BY landed_at DESC, verified DESC) FILTER (verified IS NOT NULL) AS verified,
       first(author_followers_count ORDER BY landed_at DESC, author_followers_count DESC)
           FILTER (author_followers_count IS NOT NULL) AS author_followers_count,
       first(author_following_count ORDER BY landed_at DESC, author_following_count DESC)
           FILTER (author_following_count IS NOT NULL) AS author_following_count,
       first(author_tweet_count ORDER BY landed_at DESC, author_tweet_count DESC)
           FILTER (author_tweet_count IS NOT NULL) AS author_tweet_count,
       min(landed_at) AS first_seen_at, max(landed_at) AS last_seen_at
FROM staged_posts
WHERE author_id IS NOT NULL
GROUP BY author_id
