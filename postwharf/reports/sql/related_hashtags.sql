WITH tagged AS (
    SELECT *, count(*) OVER (PARTITION BY hashtag) AS posts FROM (SELECT DISTINCT tweet_id, hashtag FROM ({{post_hashtags}}))
), pairs AS (
    SELECT a.hashtag, b.hashtag AS related_hashtag, count(*) AS shared_tweets,
           count(*) / (a.posts + b.posts - count(*)) AS similarity
    FROM tagged AS a JOIN tagged AS b ON a.tweet_id = b.tweet_id AND a.hashtag <> b.hashtag
    GROUP BY a.hashtag, b.hashtag, a.posts, b.posts
)
SELECT hashtag, (row_number() OVER (PARTITION BY hashtag ORDER BY similarity DESC, related_hashtag))::INT AS related_rank,
       related_hashtag, shared_tweets, similarity
FROM pairs
QUALIFY related_rank <= 5
