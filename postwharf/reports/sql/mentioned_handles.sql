WITH addressed AS (
    SELECT tweet_id, author_id, lower(unnest(regexp_extract_all(text, '(?:^|[[:space:]])@(\w+)', 1))) AS handle
    FROM ({{current_posts}})
), owners AS (
    SELECT lower(author_username) AS handle, first(author_id ORDER BY landed_at DESC, author_id DESC) AS owner_id
    FROM staged_posts
    WHERE author_id IS NOT NULL
    GROUP BY ALL
)
SELECT handle, count(DISTINCT tweet_id) AS num_tweets, count(DISTINCT author_id) AS num_authors, owner_id
FROM addressed LEFT JOIN owners USING (handle)
GROUP BY ALL
