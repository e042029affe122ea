SELECT tweet_id, author_id, text, created_at, engagement, author_username, verified, author_followers_count,
       author_following_count, year, month, day, hour
FROM ({{current_posts}}) LEFT JOIN ({{current_authors}}) USING (author_id, year, month, day, hour)
