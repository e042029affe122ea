WITH RECURSIVE posts AS (
    SELECT tweet_id, list_filter(referenced_tweets, lambda link: link.type = 'replied_to')[1].id AS parent_id
    FROM ({{latest_entries}})
), placed AS (
    SELECT tweet_id, tweet_id AS root_id, 0 AS depth, parent_id IS NOT NULL AS cut_off
    FROM posts
    WHERE parent_id IS NULL OR parent_id NOT IN (SELECT tweet_id FROM posts)
    UNION ALL
    SELECT posts.tweet_id, root_id, depth + 1, cut_off FROM placed JOIN posts ON parent_id = placed.tweet_id
)
SELECT tweet_id, root_id, depth, cut_off FROM posts LEFT JOIN placed USING (tweet_id)
