WITH named AS (SELECT tweet_id, country, count(*) OVER (PARTITION BY country) AS posts FROM ({{country_mentions}}))
SELECT a.country AS country_a, b.country AS country_b, count(*) AS num_tweets, a.posts AS tweets_a, b.posts AS tweets_b,
       count(*) * (SELECT count(*) FROM ({{current_posts}})) / (a.posts * b.posts) AS lift
FROM named AS a JOIN named AS b ON a.tweet_id = b.tweet_id AND a.country < b.country
GROUP BY a.country, b.country, a.posts, b.posts
