WITH posts AS (
    {{latest_entries}}
), counts AS (
    SELECT link.id AS tweet_id, count(*) FILTER (link.type = 'replied_to') AS replies,
           count(*) FILTER (link.type = 'quoted') AS quotes, count(*) FILTER (link.type = 'retweeted') AS reposts,
           count(DISTINCT author_id) AS responders
    FROM (SELECT DISTINCT tweet_id AS pointing_id, author_id, unnest(referenced_tweets) AS link FROM posts)
    WHERE link.id IS NOT NULL AND link.type IN ('replied_to', 'quoted', 'retweeted')
    GROUP BY link.id
)
SELECT counts.*, posts.tweet_id IS NOT NULL AS collected, author_id
FROM counts LEFT JOIN posts ON posts.tweet_id = counts.tweet_id
