WITH candidates AS (
    SELECT DISTINCT author_id, author_username, verified, author_followers_count, author_following_count, {{hour_key}}
    FROM staged_posts
), gaps AS (
    SELECT author_id FROM stored_authors
    WHERE NOT (author_username IS NOT NULL AND author_followers_count IS NOT NULL AND author_following_count IS NOT NULL)
)
SELECT * FROM stored_authors
UNION ALL SELECT * FROM candidates ANTI JOIN stored_authors USING (author_id)
UNION ALL SELECT * FROM candidates JOIN gaps USING (author_id)
